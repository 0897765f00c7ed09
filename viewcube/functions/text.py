"""Column expressions for keys, identifiers, numbers and dates.

Every function here takes and returns a ``Column`` so that it runs inside
Spark's generated code; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-letter codes of the 22 chart territories, with the English slug that
# chart pages use in their URLs ("row" is the rest of the world).
COUNTRY_SLUGS = {
    "us": "united-states",
    "cn": "china",
    "in": "india",
    "gb": "united-kingdom",
    "br": "brazil",
    "de": "germany",
    "jp": "japan",
    "fr": "france",
    "ca": "canada",
    "mx": "mexico",
    "au": "australia",
    "es": "spain",
    "it": "italy",
    "kr": "south-korea",
    "nl": "netherlands",
    "se": "sweden",
    "sg": "singapore",
    "hk": "hong-kong",
    "ie": "ireland",
    "ru": "russia",
    "tr": "turkey",
    "row": "world",
}

# Alternative platform keys folded onto one canonical key after normalising.
PLATFORM_ALIASES = {
    "hbo_max": "max",
    "amazon_prime": "prime_video",
    "apple_tv": "apple_tv_plus",
}

MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: dict) -> Column:
    """A constant ``map`` column built from a small Python dict."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


# The characters of the regular-expression class \s: space, tab, newline,
# vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def strip(c) -> Column:
    """Remove leading and trailing whitespace, tabs and newlines included
    (a plain character trim, cheaper than a regular expression)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def plain_number(c) -> Column:
    """Stripped text that is a plain decimal as a double, else null.

    Commas, 'NaN', 'n/a', empty text and any other junk give null.
    """
    s = strip(_col(c).cast("string"))
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast("double"))


def whole_number(c, to: str = "bigint") -> Column:
    """``plain_number`` truncated toward zero and cast to an integer type."""
    return plain_number(c).try_cast(to)


def view_count(c) -> Column:
    """Parse a view measure written as text: commas and spaces are removed,
    empty text is 0, null or unparseable text is null."""
    s = F.regexp_replace(_col(c).cast("string"), r"[,\s]", "")
    return F.when(s == "", F.lit(0.0)).otherwise(
        F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast("double"))
    )


def normalize_genre(c) -> Column:
    """Genre and event key: lower case, spaces and '-' as '_'."""
    return F.translate(F.lower(_col(c)), " -", "__")


def normalize_platform(c) -> Column:
    """Platform key: lower case, spaces as '_', '+' as '_plus'."""
    return F.replace(F.translate(F.lower(_col(c)), " ", "_"), F.lit("+"), F.lit("_plus"))


def canonical_platform(c) -> Column:
    """Platform key of chart rows: lower case, '+' as '_plus', spaces and '-'
    as '_', then known aliases folded onto one name."""
    base = F.translate(F.replace(F.lower(_col(c)), F.lit("+"), F.lit("_plus")), " -", "__")
    return F.coalesce(F.try_element_at(literal_map(PLATFORM_ALIASES), base), base)


def canonical_country(c) -> Column:
    """Country code upper-cased; page slugs such as 'united-states' map to codes."""
    slug_to_code = {slug: code.upper() for code, slug in COUNTRY_SLUGS.items()}
    raw = strip(_col(c))
    low = F.lower(raw)
    return F.when(raw != "", F.coalesce(F.try_element_at(literal_map(slug_to_code), low), F.upper(raw)))


def format_imdb_id(c) -> Column:
    """Stripped id; all digits becomes 'tt' plus zero padding to at least
    seven digits; empty becomes null; anything else is unchanged."""
    s = strip(_col(c).cast("string"))
    padded = F.concat(F.lit("tt"), F.lpad(s, F.greatest(F.length(s), F.lit(7)), "0"))
    return F.when(s == "", None).when(s.rlike(r"^[0-9]+$"), padded).otherwise(s)


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_flexible_date(c) -> Column:
    """Parse dates written in several shapes.

    Tried in order on the stripped text: y-m-d, y/m/d, d-m-y, d/m/y (unpadded
    day and month allowed), 'Month d, y' and a bare four-digit year. When none
    parses, the first 19xx or 20xx in the text gives 1 January of that year.
    Otherwise null.
    """
    s = strip(_col(c).cast("string"))

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(s, pattern, idx)

    ymd_dash = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
    ymd_slash = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
    dmy_dash = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"
    dmy_slash = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    # A space in the written form stands for any run of whitespace.
    month_name = r"^([A-Za-z]+)\s+(\d{1,2}),\s+(\d{4})$"
    month_index = F.array_position(
        F.array(*[F.lit(m) for m in MONTHS]), F.lower(part(month_name, 1))
    ).cast("string")

    candidates = [
        F.when(s.rlike(ymd_dash), _ymd(part(ymd_dash, 1), part(ymd_dash, 2), part(ymd_dash, 3))),
        F.when(s.rlike(ymd_slash), _ymd(part(ymd_slash, 1), part(ymd_slash, 2), part(ymd_slash, 3))),
        F.when(s.rlike(dmy_dash), _ymd(part(dmy_dash, 3), part(dmy_dash, 2), part(dmy_dash, 1))),
        F.when(s.rlike(dmy_slash), _ymd(part(dmy_slash, 3), part(dmy_slash, 2), part(dmy_slash, 1))),
        F.when(
            s.rlike(month_name) & (month_index != "0"),
            _ymd(part(month_name, 3), month_index, part(month_name, 2)),
        ),
        F.when(s.rlike(r"^\d{4}$"), _ymd(s, F.lit("1"), F.lit("1"))),
        F.when(s.rlike(r"(19|20)\d{2}"), _ymd(F.regexp_extract(s, r"((19|20)\d{2})", 1), F.lit("1"), F.lit("1"))),
    ]
    return F.coalesce(*candidates)


def title_slug(c, strip_punctuation: bool = True) -> Column:
    """Lower-cased title with spaces as '_', cut to 30 characters; colons and
    apostrophes are removed first when ``strip_punctuation`` is set."""
    t = F.lower(_col(c))
    if strip_punctuation:
        t = F.translate(t, ":'", "")
    return F.substring(F.translate(t, " ", "_"), 1, 30)


def season_uid(imdb_id, title, n, strip_punctuation: bool = True) -> Column:
    """'{imdb_id}_s{n}', or the title slug in place of a missing id."""
    base = F.coalesce(_col(imdb_id), title_slug(title, strip_punctuation))
    return F.concat(base, F.lit("_s"), _col(n).cast("string"))


def quarter_label(d) -> Column:
    """'qQ_YYYY' of a date (null for a null date)."""
    d = _col(d)
    return F.concat(F.lit("q"), F.quarter(d).cast("string"), F.lit("_"), F.year(d).cast("string"))


def quarter_title(d) -> Column:
    """'QQ YYYY' of a date, as printed in prediction reports."""
    d = _col(d)
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string"))


def half_label(d) -> Column:
    d = _col(d)
    half = F.when(F.quarter(d) <= 2, F.lit("1")).otherwise(F.lit("2"))
    return F.when(d.isNotNull(), F.concat(F.lit("h"), half, F.lit("_"), F.year(d).cast("string")))


def round_half_up(c, digits: int = 2) -> Column:
    """Round halves away from zero at ``digits`` places on the double value."""
    scale = 10.0 ** digits
    return F.floor(_col(c) * scale + 0.5) / scale


def title_id_from_href(c) -> Column:
    """Path segment after '/title/' in a link, or null."""
    return F.regexp_extract(_col(c), r"/title/([^/?#]+)", 1)
