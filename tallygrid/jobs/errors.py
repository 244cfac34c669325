"""Error handling for invalid input lines."""


class BadLinesError(ValueError):
    """Raised in strict mode when the input has invalid lines, before any output is written."""

    def __init__(self, count: int) -> None:
        super().__init__(f"{count} input lines cannot be used")
        self.count = count


def report_skipped(count: int, *, strict: bool) -> None:
    """Print the number of skipped lines, or raise in strict mode if there are any."""
    if strict and count:
        raise BadLinesError(count)
    print(f"Skipped lines: {count}")
