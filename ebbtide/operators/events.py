"""Event-level flags and filters."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from ebbtide.functions.conditions import flag, has_user
from ebbtide.operators.cleaning import drop_anonymous
from ebbtide.schema import PAGES, Pages


def flag_churn_events(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Drop rows without a user id and add ``churn``: 1 for cancellation events, else 0."""
    return drop_anonymous(log).withColumn("churn", flag(pages.is_cancel))


def flag_downgrade_events(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Add ``downgrade``: 1 for downgrade events, else 0. Signed-out rows are kept."""
    return log.withColumn("downgrade", flag(pages.is_downgrade))


def flag_with_rule(
    log: DataFrame, rule: Callable[[str | None], int], column: str = "churn"
) -> DataFrame:
    """Drop rows without a user id and add a flag by applying ``rule`` to the page (may be None).

    The rule is called once per distinct page in each Arrow batch, not once per event, so it must
    be a pure function of the page. A return value other than 0 or 1 fails the job.
    """

    @arrow_udf("int")
    def apply_rule(page: pa.Array) -> pa.Array:
        encoded = page.dictionary_encode(null_encoding="encode")
        flags = []
        for name in encoded.dictionary.to_pylist():
            result = rule(name)
            if result not in (0, 1):
                raise ValueError(
                    f"the rule gave {result!r} for page {name!r}, not 0 or 1"
                )
            flags.append(int(result))
        return pa.array(flags, pa.int32()).take(encoded.indices)

    return drop_anonymous(log).withColumn(column, apply_rule("page"))


def filter_flagged(flagged: DataFrame, column: str = "churn") -> DataFrame:
    """Return the rows where the flag column is 1."""
    return flagged.where(col(column) == 1)


def filter_by_pages(
    log: DataFrame, page_names: Sequence[str], columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Filter to events on the given pages and select ``columns``."""
    return log.where(col("page").isin(list(page_names))).select(*columns)


def churn_signals(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return all downgrades and the cancellations that have a user id, tagged with ``kind``."""
    signals = filter_by_pages(log, [pages.cancel, pages.downgrade])
    kind = when(pages.is_cancel, "cancellation").otherwise("downgrade")
    return signals.where(pages.is_downgrade | has_user()).select(
        kind.alias("kind"),
        "event_id",
        "user_id",
        "session_id",
        "item_in_session",
        "ts_ms",
        "level",
    )
