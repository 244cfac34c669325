from statistics import mean

import pytest

from tallygrid.grid import Grid
from tallygrid.jobs.generation import fill_point_folder
from tallygrid.queries.files import point_file_job
from tests.helpers import (
    collect_sorted_rows,
    fetch_sql_rows,
    write_text,
    read_output_lines,
)

# Each point on this grid serializes to a four-byte line.
SINGLE_DIGIT_GRID = Grid(9, 9, 3)


def test_filling_new_folder_stops_at_target_size(spark, output, capsys):
    initial_stats, *batches = collect_sorted_rows(
        fill_point_folder(spark, output, 600, 50, SINGLE_DIGIT_GRID)
    )
    assert initial_stats == (0, 0, 0, None, None)
    assert [batch[:3] for batch in batches] == [
        (1, 50, 200),
        (2, 50, 200),
        (3, 50, 200),
    ]
    stored_mean = mean(int(line[0]) for line in read_output_lines(output))
    assert mean(batch[3] for batch in batches) == pytest.approx(stored_mean)
    progress = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in progress] == ["50", "100", "150"]


def test_filling_full_folder_preserves_existing_lines_and_appends_one_batch(
    spark, tmp_path
):
    folder = tmp_path / "points"
    write_text(folder / "old.txt", ["x,y", "", "1,2"], ending="\r\n")
    for line_count, byte_count in [(3, 12), (8, 32)]:
        batches = collect_sorted_rows(
            fill_point_folder(spark, str(folder), 10, 5, SINGLE_DIGIT_GRID)
        )
        assert [batch[:3] for batch in batches] == [
            (0, line_count, byte_count),
            (1, 5, 20),
        ]


def test_point_file_job_appends_batches_until_100_mib(spark, awkward_dir):
    initial_stats, *batches = collect_sorted_rows(point_file_job(spark, awkward_dir))
    [input_stats] = fetch_sql_rows(
        awkward_dir, "SELECT count(*), sum(strlen(line) + 1) FROM point_lines"
    )
    assert initial_stats == (0, *input_stats, None, None)
    sizes = [batch[2] for batch in (initial_stats, *batches)]
    assert sum(sizes[:-1]) < 100 << 20 <= sum(sizes)
    for _, line_count, byte_count, *means in batches:
        assert (line_count, byte_count) == (500_000, pytest.approx(4_889_400, abs=2500))
        assert means == pytest.approx([5000.5] * 2, abs=28)
    assert len({batch[3:] for batch in batches}) == len(batches)
