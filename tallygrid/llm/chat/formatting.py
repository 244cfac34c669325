"""Render a DataFrame of conversation turns with a chat template."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import int_div
from tallygrid.llm.batches import Columns, map_batches, rows, text_or_empty
from tallygrid.llm.chat.formats import INSTRUCT, ChatFormat, parse_instruct
from tallygrid.plans.joins import broadcast_if_small
from tallygrid.plans.running import running_totals
from tallygrid.plans.scratch import write_table

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")
_ROWS_PER_BATCH = 256


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat = INSTRUCT, turns_per_part: int = 1000
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` as ``conv_id, part, text, loss_spans, is_whole``.

    The template receives each message's ``role`` and ``text`` with control strings escaped.
    ``loss_spans`` holds the ``start`` and ``stop`` code point offsets of its generation blocks. A
    conversation with at most ``turns_per_part`` turns yields one row, with part 0 and ``is_whole``
    set. A longer one is rendered across tasks, in parts that concatenate to the full text.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then by
    role and text. Duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Empty input returns an empty result.
    """
    if turns_per_part < 1:
        raise ValueError(f"turns_per_part must be positive, got {turns_per_part}")
    chat_format.compile()

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        template = chat_format.compile()
        escape = chat_format.escape
        for conv_id, part, total_turns, roles, texts in rows(batches):
            messages = [
                {"role": escape(r), "text": escape(t)} for r, t in zip(roles, texts)
            ]
            rendered = template.render(messages, part * turns_per_part, total_turns)
            yield conv_id, part, rendered.text, rendered.spans, total_turns is None

    parts_df = (
        _split_into_parts(turns_df, turns_per_part)
        .groupBy("conv_id", "part", "total")
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"))
        .select("conv_id", "part", "total", "turns.role", "turns.text")
    )
    spans_type = "ARRAY<STRUCT<start: LONG, stop: LONG>>"
    schema = f"conv_id LONG, part LONG, text STRING, loss_spans {spans_type}, is_whole BOOLEAN"
    return map_batches(
        parts_df, lambda batches: _to_column_batches(render_parts(batches)), schema
    )


def audit_instruct(formatted_df: DataFrame) -> DataFrame:
    """Parse conversations rendered in the default format and return their counts and checksums.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text of the loss spans.

    ``formatted_df`` is scanned twice. Single-part conversations are audited without a shuffle.
    The parts of a longer one must be hashed in order, so they are streamed through a single task.
    """

    def audit_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows(batches), itemgetter(0)):
            n_turns = loss_chars = total_chars = 0
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            for _, text, spans in parts:
                turns = parse_instruct(text)
                loss_text = "".join(
                    INSTRUCT.unescape(text[s["start"] : s["stop"]]) for s in spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                total_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars

    multipart_df = formatted_df.filter("NOT is_whole").repartition("conv_id")
    ordered_df = formatted_df.filter("is_whole").union(
        multipart_df.sortWithinPartitions("conv_id", "part")
    )
    return map_batches(
        ordered_df.select("conv_id", "text", "loss_spans"),
        lambda batches: _to_column_batches(audit_conversations(batches)),
        "conv_id LONG, n_turns LONG, turns_sha256 STRING, loss_chars LONG, loss_sha256 STRING,"
        " formatted_chars LONG",
    )


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part`` and, for multipart conversations, the ``total`` turn count."""
    turns_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        text_or_empty("role"),
        text_or_empty(),
    )
    turn_counts_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids_df = write_table(
        turn_counts_df.filter(F.col("count") > turns_per_part).select("long_id")
    )
    long_ids_df = broadcast_if_small(long_ids_df, long_ids_df.count())
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    single_part_df = turns_df.join(long_ids_df, join_condition, "anti").withColumn(
        "part", F.lit(0)
    )
    numbered_df = running_totals(
        turns_df.join(long_ids_df, join_condition, "semi"),
        {"turns": F.lit(1)},
        _TURN_ORDER,
        by=["conv_id"],
    )
    multipart_df = numbered_df.select(
        *turns_df.columns,
        int_div(F.col("running_turns") - 1, turns_per_part).alias("part"),
        F.col("overall_turns").alias("total"),
    )
    return single_part_df.unionByName(multipart_df, allowMissingColumns=True)


def _to_column_batches(results: Iterator[tuple]) -> Iterable[Columns]:
    while batch := list(islice(results, _ROWS_PER_BATCH)):
        yield list(zip(*batch))
