"""Individual user-level features and labels, each returned as a separate DataFrame.

``features.user_features`` computes the label and all six features in one pass. Use these functions
for a single feature, or join their results with ``features.attach_features`` to build a custom user
table. All of them take the raw log and ignore rows without a user id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from ebbtide.functions.clock import days_between, hour_of_day
from ebbtide.functions.conditions import any_flag
from ebbtide.operators.cleaning import drop_anonymous
from ebbtide.operators.encoding import CategoryIndex
from ebbtide.operators.ordering import OrderedGroups
from ebbtide.schema import PAGES, Pages


def get_distinct_users(log: DataFrame) -> DataFrame:
    """Return the distinct user ids."""
    return drop_anonymous(log).select("user_id").distinct()


def get_churned_users(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return the ids of users who cancelled at least once."""
    return get_distinct_users(log.where(pages.is_cancel))


def churn_labels(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Set each user's ``label`` to 1 if they ever cancelled, even with later activity, else 0."""
    return count_events_per_user(log, pages).drop("n_events")


def count_events_per_user(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return the event count and churn label for each user."""
    per_user = drop_anonymous(log).groupBy("user_id")
    return per_user.agg(
        count("*").alias("n_events"), any_flag(pages.is_cancel).alias("label")
    )


def build_churn_label_report(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Number all users in lexicographic id order, with a separate row number for churned users."""
    numbered = (
        OrderedGroups.slice_all(churn_labels(log, pages), [], ["user_id"])
        .running_totals({"position": lit(1), "churned_position": col("label")})
        .rows()
    )
    churned_position = when(col("label") == 1, col("churned_position"))
    return numbered.withColumn("churned_position", churned_position).orderBy("user_id")


def activity_span(log: DataFrame) -> DataFrame:
    """Return each user's first and last timestamps and their UTC date diff as ``days_active``."""
    return (
        drop_anonymous(log)
        .groupBy("user_id")
        .agg(F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))
        .withColumn("days_active", days_between("first_ts_ms", "last_ts_ms"))
    )


def avg_play_hour(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return each listener's mean UTC play hour. The mean is not circular: 23 and 1 give 12."""
    plays = drop_anonymous(log).where(pages.is_play)
    return plays.groupBy("user_id").agg(avg(hour_of_day()).alias("avg_play_hour"))


def session_counts(log: DataFrame) -> DataFrame:
    """Count each user's distinct session ids as ``n_sessions``. Null counts as one session."""
    sessions = drop_anonymous(log).select("user_id", "session_id").distinct()
    return sessions.groupBy("user_id").agg(count("*").alias("n_sessions"))


def avg_session_songs(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Average each user's count of plays with a non-null song over their sessions with a play."""
    plays = drop_anonymous(log).where(pages.is_play)
    sessions = plays.groupBy("user_id", "session_id").agg(
        count("song").alias("n_songs")
    )
    return sessions.groupBy("user_id").agg(avg("n_songs").alias("avg_sess_songs"))


def error_counts(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Count each user's error page events as ``n_errors``. Users with no errors are omitted."""
    errors = drop_anonymous(log).where(pages.is_error)
    return errors.groupBy("user_id").agg(count("*").alias("n_errors"))


def resolve_user_genders(log: DataFrame) -> DataFrame:
    """Return one ``gender`` per user: the lexicographic minimum, or null if all values are null."""
    user_genders = drop_anonymous(log).select("user_id", "gender").distinct()
    return user_genders.groupBy("user_id").agg(F.min("gender").alias("gender"))


def gender_numbers(log: DataFrame) -> DataFrame:
    """Index-encode each user's gender as ``gender_dum``; 0 is the gender with the most events."""
    index = CategoryIndex.fit(drop_anonymous(log), "gender")
    return index.encode(resolve_user_genders(log), "gender", "gender_dum").drop(
        "gender"
    )


def one_hot_encode_gender(log: DataFrame) -> DataFrame:
    """One-hot encode each user's gender as an ``indicator`` array, so models infer no ordering."""
    index = CategoryIndex.fit(drop_anonymous(log), "gender")
    return index.one_hot(resolve_user_genders(log), "gender", "indicator")
