"""Column expressions that read one load-balancer access-log line.

Everything here is a built-in Spark SQL expression, so parsing runs inside
whole-stage codegen on the executors; there is no Python per row.

A line is a sequence of tokens. A token starts at a non-white-space
character; a token that starts with a double quote and has a later quote
runs to (and includes) that quote, any other token runs to the next white
space. The fields the analytics need are token 0 (time), token 2 (client
``address:port``) and token 11 (the quoted request line).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token pattern: a quoted run closed by the next quote, else a run of non-blanks.
# The possessive quantifiers match exactly the same tokens as '"[^"]*"|\S+'
# but never backtrack.
TOKEN_PATTERN = r'"[^"]*+"|\S++'

# A request line that yields a bare URL: quote, GET or PUT (any letter case),
# the target, HTTP/1.1 and the closing quote. Group 1 is the target.
BARE_URL_REQUEST_PATTERN = r'(?is)^"(?:GET|PUT)(.*)HTTP/1\.1"$'

# The first 19 characters of the time token: date and time of day, to the second.
TIMESTAMP_SHAPE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Fewest tokens a usable line has (the request line is token 11).
MIN_TOKENS = 12

REASON_TOO_FEW_TOKENS = "too_few_tokens"
REASON_BAD_TIMESTAMP = "bad_timestamp"


def tokens(value: Column | str) -> Column:
    """All tokens of a line, in order, as ``array<string>``."""
    col = F.col(value) if isinstance(value, str) else value
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def token(toks: Column, index: int) -> Column:
    """Token ``index`` (0-based), or null when the line is shorter."""
    return F.get(toks, index)


def epoch_seconds(time_token: Column) -> Column:
    """UTC epoch seconds of the first 19 characters of a time token.

    Whatever follows the seconds (fraction, ``Z``, an offset) is ignored and
    the text is read as UTC. Impossible dates, a wrong shape or a token shorter
    than 19 characters give null. A literal ``Z`` is appended before parsing so
    the result does not depend on the session time zone.
    """
    head = F.substring(time_token, 1, 19)
    parsed = F.try_to_timestamp(F.concat(head, F.lit("Z")), F.lit(TIMESTAMP_FORMAT + "X"))
    return F.when(head.rlike(TIMESTAMP_SHAPE_PATTERN), F.unix_seconds(parsed))


def time_text(time_token: Column) -> Column:
    """The time as ``yyyy-MM-ddTHH:mm:ss`` text, for lines whose time parsed.

    For a strictly parsed time the first 19 characters of the token are
    exactly that rendering, so no formatting (and no time zone) is involved.
    """
    return F.substring(time_token, 1, 19)


def client_ip(client_token: Column) -> Column:
    """Client address: the client token up to its first colon.

    IPv6 clients are written without brackets, so they keep only their first
    group (``2001:db8::1:5001`` gives ``2001``); that is the defined behaviour.
    """
    return F.substring_index(client_token, ":", 1)


def request_url(request_token: Column) -> Column:
    """URL of a request token.

    For GET or PUT over HTTP/1.1 (any letter case) the target between the
    method and the protocol, trimmed of spaces; for anything else the whole
    token, quotes included.
    """
    return F.when(
        request_token.rlike(BARE_URL_REQUEST_PATTERN),
        F.trim(F.regexp_extract(request_token, BARE_URL_REQUEST_PATTERN, 1)),
    ).otherwise(request_token)
