"""Parse URLs and extract redirects and canonical links from HTML using built-in Spark functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    translate,
    trim,
    when,
)

from arpent.functions.columns import ColumnOrName, as_column
from arpent.llm.rows import let

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_\w*|gclid|fbclid)(=|$)"
# Match comments and scripts so that any tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`. Empty if null or missing `://`."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: ColumnOrName) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _part(url, 2)


def normalize_url(url: ColumnOrName) -> Column:
    """Normalize a URL to a `host`, `path` and `query` struct, dropping the scheme, fragment and tracking parameters."""
    parameters = F.filter(
        split(_part(url, 3), "&"),
        lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = array_join(parameters, "&")
    return struct(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        query.alias("query"),
    )


def resolve_url(base: ColumnOrName, link: ColumnOrName) -> Column:
    """Resolve `link` against `base` to an absolute URL. Returns null for targets without a host, such as `mailto:`."""
    link = as_column(link)
    scheme = regexp_extract(base, "(?s)^.*?:(?=//)", 0)
    path = extract_path(base)
    origin = concat(scheme, lit("//"), _part(base, 1))
    link_path, suffix = (
        regexp_extract(link, "(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = concat(regexp_extract(path, "(?s)^(.*)/", 1), lit("/"))
    resolved_path = _remove_dot_segments(
        when(link.startswith("/"), link_path).otherwise(concat(base_dir, link_path))
    )
    return (
        when(
            link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"),
            when(link.rlike("^[^:]*://"), link),
        )
        .when(link.startswith("//"), concat(scheme, link))
        .when(link.startswith("?"), concat(origin, path, link))
        .when(link_path == "", as_column(base))
        .otherwise(concat(origin, resolved_path, suffix))
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return one (`url`, `target`) row per canonical link or meta refresh redirect in each page's `html`."""
    tags = F.filter(
        regexp_extract_all("html", lit(_HTML_TAG_PATTERN), 1),
        lambda tag: tag.rlike("(?i)canonical|refresh"),
    )
    redirect = regexp_extract(
        _extract_attribute("content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
    )
    link = when(
        _extract_attribute("rel").rlike(r"(?i)(^|\s)canonical($|\s)"),
        _extract_attribute("href"),
    )
    link = link.when(_extract_attribute("http-equiv").rlike("(?i)^refresh$"), redirect)
    links = pages.select("url", explode(tags).alias("tag"))
    links = links.select(
        "url", replace(trim(link), lit("&amp;"), lit("&")).alias("link")
    ).filter("link != ''")
    return links.select(
        "url", let(col("link"), lambda href: resolve_url("url", href)).alias("target")
    ).dropna()


def _part(url: ColumnOrName, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _extract_attribute(name: str) -> Column:
    value = regexp_extract("tag", rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    return regexp_replace(value, "^[\"']", "")


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` segments in an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, array(segment)))
        )

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
