"""Errors raised by the jobs."""


class DataQualityError(Exception):
    """A raw export line broke a decoding rule and the job was told to stop.

    ``source``, ``file_name``, ``line_no``, ``line`` and ``rule`` describe the
    first offending line so that operators can find and fix it.
    """

    def __init__(self, source: str, file_name: str, line_no: int, line: str, rule: str):
        self.source = source
        self.file_name = file_name
        self.line_no = line_no
        self.line = line
        self.rule = rule
        super().__init__(f"{source} export {file_name}, line {line_no}: {rule}: {line!r}")


class HistoryError(Exception):
    """A computed agreement history failed its own check, so it was not saved."""
