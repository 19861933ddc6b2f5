"""Date and time expressions using UTC ``timestamp_ntz``, independent of the session time zone."""

_OFFSET = r"[+-](?:(?:0\d|1[0-7])(?::?[0-5]\d)?|18(?::?00)?)"
_LOCAL_DATETIME = r"\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)"
_ISO_8601 = rf"\A({_LOCAL_DATETIME})(?:Z|{_OFFSET})?\z"
_BASIC_FORMAT = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"


def parse_time(text: str) -> str:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC. Return null for invalid input.

    The basic format ``20210304T050607Z`` and a decimal comma are also supported.
    The format is validated first because Spark's cast also accepts strings such as
    ``T10:00``, for which it fills in the current date.
    """
    text = f"regexp_replace(replace({text}, ',', '.'), r'{_BASIC_FORMAT}', '$1-$2-$3T$4:$5:$6')"
    local_datetime = f"regexp_extract({text}, r'{_ISO_8601}', 1)"
    offset = f"replace(substr({text}, length({local_datetime}) + 1), 'Z')"
    return f"convert_timezone('UTC' || {offset}, 'UTC', try_cast({local_datetime} AS timestamp_ntz))"


def month_start(timestamp: str) -> str:
    """Return the first day of the calendar month."""
    return f"trunc(date({timestamp}), 'month')"


def week_start(timestamp: str) -> str:
    """Return the Monday of the week."""
    return f"trunc(date({timestamp}), 'week')"


def extract_year(timestamp: str) -> str:
    """Return the year as a bigint."""
    return f"bigint(year({timestamp}))"


PUBLISHED = parse_time("published_at")
UPDATED = parse_time("updated_at")
