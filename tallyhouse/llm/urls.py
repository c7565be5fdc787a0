"""Column expressions for parsing URLs and extracting page aliases from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"

# Match comments and scripts first so that tags inside them are skipped.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\b[^>]*+))"
)
_CANONICAL_PATTERN = r"(?i)(^|\s)canonical(\s|$)"
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""
_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, or an empty string if there is none.

    The host is everything after the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment, which do not affect page identity. Null if there is no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.lit("://"),
        F.nullif(extract_host(url), F.lit("")),
        path,
        _extract_url_part(url, 3),
    )


def extract_aliases(html: Column) -> Column:
    """Return the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            _CANONICAL_PATTERN
        )
        is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        raw_target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            F.regexp_extract(
                _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
            ),
        )
        return F.btrim(
            F.replace(raw_target, F.lit("&amp;"), F.lit("&")), F.lit(" \t\r\n")
        )

    tags = F.regexp_extract_all(
        F.coalesce(html, F.lit("")), F.lit(_LINK_OR_META_PATTERN), F.lit(1)
    )
    return F.array_distinct(
        F.filter(F.transform(tags, extract_target), lambda target: target != "")
    )


def resolve_url(base_url: Column, target: Column) -> Column:
    """Resolve ``target`` against ``base_url``, only as fully as ``normalize_url`` requires."""
    origin = F.concat(F.lit("://"), extract_host(base_url))
    base_path = extract_path(base_url)
    path, suffix = (
        F.regexp_extract(target, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.coalesce(F.regexp_substr(base_path, F.lit(r"(?s)^.*/")), F.lit("/"))
    absolute_path = F.when(path.startswith("/"), path).otherwise(
        F.concat(base_dir, path)
    )
    return (
        F.when(target.rlike(f"{_SCHEME_PATTERN}//"), target)
        .when(target.rlike(_SCHEME_PATTERN), F.lit(None))
        .when(target.startswith("//"), F.concat(F.lit(":"), target))
        .when(target.startswith("?"), F.concat(origin, base_path, target))
        .when(path == "", base_url)
        .otherwise(F.concat(origin, _remove_dot_segments(absolute_path), suffix))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    quoted = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return F.regexp_replace(quoted, r"""^["']|["']\z""", "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*+\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
