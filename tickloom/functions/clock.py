"""SQL expressions for timestamps, trading days and ISO-8601 strings, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from tickloom.settings import TRADING_TIMEZONE

MICROS_PER_SEC = 1_000_000
MINUTE_SEC = 60
HOUR_SEC = 3_600
DAY_SEC = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_LOCAL_TIME_PATTERN = (
    rf"(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?"
)
_OFFSET_PATTERN = rf"(?:Z|[+-]{_HOUR_MINUTE_PATTERN})"


def timestamp_literal(dt: datetime) -> str:
    """Convert a datetime to a SQL timestamp constant. ``dt`` must be timezone-aware."""
    return f"timestamp_micros({(dt - _EPOCH) // timedelta(microseconds=1)})"


def add_seconds(ts: str, seconds: int) -> str:
    """Add ``seconds`` of elapsed time to a timestamp."""
    return f"timestamp_micros(unix_micros({ts}) + {seconds * MICROS_PER_SEC})"


def floor_to(ts: str, seconds: int) -> str:
    """Round ``ts`` down to a multiple of ``seconds`` since the epoch."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {seconds * MICROS_PER_SEC}))"


def ceil_to(ts: str, seconds: int) -> str:
    """Round ``ts`` up to a multiple of ``seconds`` since the epoch."""
    return f"timestamp_micros(unix_micros({ts}) + pmod(-unix_micros({ts}), {seconds * MICROS_PER_SEC}))"


def interval_index(ts: str, seconds: int) -> str:
    """Return the index of the epoch-aligned interval of length ``seconds`` that contains ``ts``."""
    return f"floor(unix_seconds({ts}) / {seconds})"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def millis_between(start: str, end: str) -> str:
    """Return the milliseconds elapsed from ``start`` to ``end``, rounded toward negative infinity."""
    micros = micros_between(start, end)
    return f"(({micros} - pmod({micros}, 1000)) DIV 1000)"


def order_key(ts: str, row_id: str) -> str:
    """Build a numeric sort key from timestamp, then id. Unlike a struct, it allows hash aggregation without a sort."""
    return f"(CAST(unix_micros({ts}) AS DECIMAL(18, 0)) * {2**64} + {row_id})"


def utc_date(ts: str) -> str:
    """Return the UTC calendar date."""
    return f"date_from_unix_date(int({interval_index(ts, DAY_SEC)}))"


def local_date(ts: str, zone: str = TRADING_TIMEZONE) -> str:
    """Return the date in ``zone``, accounting for DST. For a bar's end time, this is the trading day."""
    return utc_date(f"from_utc_timestamp({ts}, '{zone}')")


def local_hour(ts: str, zone: str = TRADING_TIMEZONE) -> str:
    """Return the hour of day (0 to 23) in ``zone``."""
    local_ts = f"from_utc_timestamp({ts}, '{zone}')"
    return f"int(pmod({interval_index(local_ts, HOUR_SEC)}, 24))"


def format_iso(ts: str) -> str:
    """Format as ISO-8601 in UTC with a ``+00:00`` suffix and six fractional digits, omitted for whole seconds."""
    micros = f"pmod(unix_micros({ts}), {MICROS_PER_SEC})"
    whole_seconds = f"string(timestampadd(SECOND, unix_seconds({ts}), TIMESTAMP_NTZ'1970-01-01 00:00:00'))"
    fraction = f"IF({micros} = 0, '', concat('.', lpad(string({micros}), 6, '0')))"
    return f"concat(replace({whole_seconds}, ' ', 'T'), {fraction}, '+00:00')"


def truncate_to_millis(ts: str) -> str:
    """Truncate a timestamp to millisecond precision."""
    return f"timestamp_millis(unix_millis({ts}))"


def parse_iso(text: str, offset_required: bool = False) -> str:
    """Parse an ISO-8601 string into a timestamp, returning null if it is invalid.

    A full date and time are required, and a missing offset means UTC. A plain cast would accept
    ``2024`` as a timestamp and interpret strings without an offset in the session time zone.
    """
    pattern = (
        rf"\A{_LOCAL_TIME_PATTERN}{_OFFSET_PATTERN}{'' if offset_required else '?'}\z"
    )

    def parse_as_utc(local_text: str) -> str:
        return f"try_cast(concat({local_text}, 'Z') AS TIMESTAMP)"

    local_ts = parse_as_utc(f"left({text}, length({text}) - 6)")
    offset = f"CAST(right({text}, 6) AS INTERVAL HOUR TO MINUTE)"
    return f"""CASE WHEN NOT {text} RLIKE r'{pattern}' THEN NULL
        WHEN substr({text}, -6, 1) IN ('+', '-') THEN {local_ts} - {offset}
        ELSE {parse_as_utc(f"btrim({text}, 'Z')")} END"""
