"""Column expressions for parsing and canonicalizing URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    ifnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substring_index,
    translate,
    when,
)

# Query parameters used only for traffic attribution.
TRACKING_PARAMETER = r"^(?i:utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def host_of(url: Column | str) -> Column:
    """Extract the lower-cased host, from the first `://` up to `/`, `?` or `#`; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def path_of(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if absent."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    Scheme and host are lower-cased, and an empty path becomes `/`. The default port, the fragment
    and tracking parameters are removed, and the remaining parameters are sorted. Nulls and strings
    without `://` are returned unchanged.
    """
    origin = concat(
        ascii_lower(substring_index(url, "://", 1)), lit("://"), host_of(url)
    )
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    base_url = concat(
        regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2"),
        regexp_replace(path_of(url), r"\A\z", "/"),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(url.contains("://"), concat_ws("?", base_url, query)).otherwise(url)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return ifnull(regexp_extract(url, _HOST_PATH_QUERY, group), lit(""))
