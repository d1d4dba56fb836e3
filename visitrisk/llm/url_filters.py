"""Match URLs against large allow and block lists using only Spark SQL functions.

Each rule is compiled to a regular expression and indexed by its literal token that is rarest among
the URLs. Joining on a URL's tokens yields a few candidate rules, and only those are evaluated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    min_by,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from visitrisk.llm.tables import keep, deduplicate_by_key, workspace
from visitrisk.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_LABEL_START, _HOST_END = r"^(?:[^/?#]*\.)?", r"(?![^/?#])"
_TOKEN_PATTERN = "[a-z0-9]+"
# A rule token is only guaranteed to be a whole URL token if it has a fixed separator on both sides.
_WHOLE_TOKEN_PATTERN = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
# Added to every URL's tokens; rules without a whole token are indexed under it.
_WILDCARD_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rows: Sequence[Sequence[str]], *columns: str
) -> DataFrame:
    """Create a small rule DataFrame from Python values. Read large rule lists from files instead."""
    rules = array(*[struct(*map(lit, row)) for row in rows])
    fields = ", ".join(f"{name}: string" for name in columns)
    return spark.range(1, numPartitions=1).select(
        inline(rules.cast(f"array<struct<{fields}>>"))
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``verdict``, ``host`` and ``path``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. Paths are
    case-sensitive and a null path is treated as empty. Rules without a host are skipped.
    """
    host = _ascii_lower(col("host"))
    path = coalesce(col("path"), lit(""))
    return _compile_rules(
        rules.where(host != ""),
        is_site=True,
        text=concat(host, path),
        regex=concat(
            lit(_LABEL_START), _escape_regex(host), lit(_HOST_END), _escape_regex(path)
        ),
        literal=concat(lit("|"), host, lit("|"), _ascii_lower(path)),
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile Adblock-style rules from rows of ``verdict`` and ``pattern``.

    A pattern may match anywhere after the scheme, ignoring ASCII case. ``*`` matches any text and
    ``^`` matches the start, the end or a non-alphanumeric character. A leading ``||`` anchors the
    pattern to the start of a host label, and a trailing ``|`` to the end. Empty patterns are skipped.
    """
    pattern = _ascii_lower(col("pattern"))
    body = _escape_regex(regexp_replace(pattern, r"^\|\||\|\z", ""))
    for wildcard, replacement in ((r"\*", ".*"), (r"\^", r"(?:^|[^a-z0-9]|\z)")):
        body = replace(body, lit(wildcard), lit(replacement))
    start_anchor = when(pattern.startswith("||"), _LABEL_START).otherwise("")
    end_anchor = when(pattern.endswith("|"), r"\z").otherwise("")
    regex = concat(lit("(?is)"), start_anchor, body, end_anchor)
    return _compile_rules(
        rules.where(pattern != ""), False, col("pattern"), regex, literal=pattern
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Apply compiled rules to each ``url`` and return its ``host``, ``path`` and ``verdict`` by ``page_id``.

    Site rules take precedence over patterns, and longer rules over shorter ones; block wins ties. The
    winning rule is returned in ``rule`` for a site rule or ``pattern`` for a pattern. If none matches,
    the verdict is ``default``. A null url, or one without ``://``, has an empty host and path. Rows
    without an id are skipped, pages are deduplicated by id, and other columns are ignored.
    """
    url = coalesce(col("url"), lit(""))
    host, path, suffix = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    with workspace(pages.sparkSession) as materialize:
        urls = materialize(
            deduplicate_by_key(pages, "page_id", "url").select(
                "page_id",
                _ascii_lower(host).alias("host"),
                path.alias("path"),
                suffix.alias("rest"),
            )
        )
        address = concat("host", "path", "rest")
        token_array = array_distinct(
            regexp_extract_all(_ascii_lower(address), lit(_TOKEN_PATTERN), 0)
        )
        tokens = urls.select(
            "page_id",
            explode(array_append(token_array, _WILDCARD_TOKEN)).alias("token"),
        )
        rule_index = materialize(index_rules(rules, tokens))
        candidates = lookup_join(tokens, rule_index, ["token"]).select(
            col("page_id").alias("of_page"), "rule"
        )

        join_condition = (col("page_id") == col("of_page")) & regexp_like(
            address, col("rule.regex")
        )
        matches_by_page = urls.join(candidates, join_condition, "left").groupBy(
            "page_id", "host", "path"
        )
        return keep(
            matches_by_page.agg(F.max("rule").alias("best")).select(
                "page_id",
                "host",
                "path",
                when(col("best.is_site"), col("best.text")).alias("rule"),
                coalesce("best.verdict", lit(default)).alias("verdict"),
                when(~col("best.is_site"), col("best.text")).alias("pattern"),
            )
        )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct ``rule`` by its ``token`` found in the fewest URLs, preferring the longest on ties."""
    rule_tokens = rules.select("rule", explode_outer("tokens").alias("token")).fillna(
        {"token": _WILDCARD_TOKEN}
    )
    token_counts = lookup_join(
        rule_tokens, url_tokens.groupBy("token").count(), ["token"], "left"
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return token_counts.groupBy("rule").agg(min_by("token", sort_key).alias("token"))


def _compile_rules(
    rules: DataFrame, is_site: bool, text: Column, regex: Column, literal: Column
) -> DataFrame:
    """Build each ``rule`` struct and its ``tokens``. Fields are in precedence order, so ``max`` picks the winner."""
    verdict_error = raise_error(
        concat(lit(f"Expected {ALLOW} or {BLOCK} as the verdict of "), text)
    )
    rule = struct(
        lit(is_site).alias("is_site"),
        length(text).alias("length"),
        when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
        text.alias("text"),
        regex.alias("regex"),
    )
    tokens = regexp_extract_all(literal, lit(_WHOLE_TOKEN_PATTERN), 0)
    return rules.select(rule.alias("rule"), tokens.alias("tokens"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
