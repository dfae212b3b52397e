"""Activity log schemas, page names used in the analyses, and model feature columns."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

# Event column names and data types, in storage order.
EVENT_FIELDS = {
    "user_id": "string",
    "session_id": "bigint",
    "item_in_session": "bigint",
    "ts_ms": "bigint",
    "page": "string",
    "song": "string",
    "artist": "string",
    "length": "double",
    "gender": "string",
    "level": "string",
    "auth": "string",
    "method": "string",
    "status": "bigint",
    "first_name": "string",
    "last_name": "string",
    "location": "string",
}

EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_FIELDS.items()
)
LOG_SCHEMA = f"event_id bigint, {EVENT_SCHEMA}"
DELIVERY_SCHEMA = f"{LOG_SCHEMA}, batch_date date"

# The behaviour features of the user table, in the order of the model's input vector.
FEATURES = (
    "avg_play_hour",
    "gender_dum",
    "days_active",
    "n_sessions",
    "avg_sess_songs",
    "n_errors",
)


@dataclass(frozen=True)
class Pages:
    """A service's page names for the four actions used in the analyses. Matching is exact."""

    play: str = "NextSong"
    cancel: str = "Cancellation Confirmation"
    downgrade: str = "Downgrade"
    error: str = "Error"

    @property
    def is_play(self) -> Column:
        return col("page") == self.play

    @property
    def is_cancel(self) -> Column:
        return col("page") == self.cancel

    @property
    def is_downgrade(self) -> Column:
        return col("page") == self.downgrade

    @property
    def is_error(self) -> Column:
        return col("page") == self.error


PAGES = Pages()
