"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from wardlake.functions.sql import literal, matches

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_FULL_ISO_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)"
# Capture groups: date, hour, minute, second, zone. Everything after the date is optional.
_ISO_TIME = r"\s*(\d{4}-\d\d-\d\d)(?:[T ](\d\d)(?::(\d\d)(?::(\d\d(?:\.\d+)?))?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*"


def resolve_run_time(now: datetime | None) -> datetime:
    """Return ``now`` in UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if now is None:
        return datetime.now(UTC)
    return now.replace(tzinfo=UTC) if now.tzinfo is None else now.astimezone(UTC)


def format_iso_time(run_time: datetime | None) -> str:
    """Format the run time as an ISO-8601 string with microseconds."""
    return resolve_run_time(run_time).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def run_timestamp(now: datetime | None) -> str:
    """Return ``now`` as a literal, defaulting to ``current_timestamp()``, which is re-evaluated per micro-batch."""
    return (
        "current_timestamp()" if now is None else f"TIMESTAMP'{format_iso_time(now)}'"
    )


def parse_iso_time(text: str) -> str:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Invalid input yields null."""

    def extract(group: int, default: str) -> str:
        return f"coalesce(nullif(regexp_extract({text}, {literal(_ISO_TIME)}, {group}), ''), '{default}')"

    time_of_day = (
        f"concat_ws(':', {extract(2, '00')}, {extract(3, '00')}, {extract(4, '00')})"
    )
    return f"""try_cast(CASE
        WHEN {matches(text, _FULL_ISO_TIME)} THEN {text}
        WHEN {matches(text, _ISO_TIME)} THEN concat({extract(1, "")}, 'T', {time_of_day}, {extract(5, "Z")})
    END AS TIMESTAMP_LTZ)"""


def epoch_hour(timestamp: str) -> str:
    """Convert ``timestamp`` to whole hours since the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / 3600)"


def hour_start(hour: str) -> str:
    """Return the start timestamp of an `epoch_hour`."""
    return f"timestamp_seconds({hour} * 3600)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"
