"""Exceptions raised by jobs."""


class DataQualityError(RuntimeError):
    """A data quality check required for downstream processing failed."""


class MissingTableError(LookupError):
    """A table was never written, or its write did not finish."""


class StaleTableError(MissingTableError):
    """A table references keys from a dimension that has since been rebuilt."""


class RefreshStopped(RuntimeError):
    """A refresh reached the table it was configured to stop before."""
