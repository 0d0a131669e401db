"""Detect credentials whose parts (identifier, secret and endpoint) are spread across a passage.

Strong candidates are recognizable as secrets or keys by pattern alone. Weak candidates, such as a username, short
password or host, are usually harmless and are only reported near a complementary part. Uses only Spark built-ins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    inline,
    lit,
    nullif,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starloom.llm.selection import document_key
from starloom.runtime.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule for a credential part. Group 1 of ``pattern`` captures the part and must end the match.

    Parts with at least ``strong_from`` characters are strong. If ``strong_from`` is None, they are always weak.
    """

    name: str
    role: str | None
    pattern: str
    strong_from: int | None = None


def _assignment_regex(key_regex: str, value_regex: str) -> str:
    return rf"""(?i:{key_regex})["']? *[:=] *["']?({value_regex})"""


_VALUE_REGEX = "[A-Za-z0-9+/_.=-]+"
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64_CHAR}*{char_class})" for char_class in ("[a-z]", "[A-Z]", "[0-9]")
)
_HOST_PREFIX_REGEX = (
    r"""://(?:[^\s/@]+@)?|(?i:host|server)["']? *[:=] *["']?(?!\w+://)"""
)

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        _assignment_regex("password|passwd|secret|token|api_?key", _VALUE_REGEX),
        strong_from=6,
    ),
    CredentialPattern("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", strong_from=20),
    CredentialPattern("hex", SECRET, "([0-9a-f]{24,})", strong_from=24),
    CredentialPattern(
        "passcode",
        SECRET,
        _assignment_regex(
            "(?<![a-z])(?:pwd|pass|pin|auth|(?:access|secret|private)_?key)",
            _VALUE_REGEX,
        ),
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        f"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{32}}){_MIXED_CHARS_LOOKAHEAD}({_BASE64_CHAR}+={{0,2}})",
    ),
    CredentialPattern("url_password", SECRET, r"://[^\s:/@]+:([^\s/@]+)(?=@)"),
    CredentialPattern(
        "user",
        IDENTIFIER,
        _assignment_regex(
            "(?<![a-z])(?:user(?:_?name)?|login|(?:client|account)_?id)", r"[\w.@-]+"
        ),
    ),
    CredentialPattern("url_user", IDENTIFIER, r"://([^\s:/@]+)(?=:[^\s/@]+@)"),
    CredentialPattern(
        "host", ENDPOINT, rf"(?:{_HOST_PREFIX_REGEX})([A-Za-z0-9.-]+(?::\d{{1,5}})?)"
    ),
    CredentialPattern(
        "address",
        ENDPOINT,
        r"(?<![\d.])((?:\d{1,3}\.){3}\d{1,3}(?::\d{1,5})?)(?!\.?\d)",
    ),
)

BLANK_LINE = r"\n[ \t\r]*\n"


def find_credentials(
    docs_df: DataFrame,
    rules: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    max_distance: int = 200,
    scope_delimiter: str = BLANK_LINE,
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for every row, sorted by start offset and then by ``rules`` order.

    Each span has ``kind``, ``role``, ``start`` and ``end`` (code points, end exclusive), ``strong`` and ``partners``.
    ``match_start`` is the offset of the full match, including any prefix such as the key of an assignment.
    ``partners`` lists the other roles found in the same scope within ``max_distance`` characters of the span's start.
    Scopes are split on the ``scope_delimiter`` regex. A weak secret is reported if it has any partner; other weak
    parts are reported only if they have a secret as a partner.

    Null or empty text yields no spans, and long text is scanned without truncation. Duplicate rows and rows with a
    null or non-unique id each get the spans for their own text.
    """
    keyed_df = docs_df.select(document_key().alias("document"), "text")
    prefilter_regex = "|".join(
        rule.pattern
        for rule in rules
        if rule.role == SECRET or rule.strong_from is not None
    )
    candidates_df = materialize(
        _find_candidate_spans(
            keyed_df.filter(col("text").rlike(prefilter_regex)), rules, scope_delimiter
        )
    )
    has_required_partner = when(col("role") == SECRET, size("partners") > 0).otherwise(
        array_contains("partners", SECRET)
    )
    detected_df = _join_nearby_parts(candidates_df, max_distance).filter(
        col("strong") | has_required_partner
    )
    span = struct(
        "kind", "role", "start", "end", "strong", "partners", "match_start"
    ).alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "kind_no", span)))
    spans_df = detected_df.groupBy("document").agg(sorted_spans["span"].alias("spans"))
    all_docs_df = keyed_df.select("document").join(
        materialize(spans_df), "document", "left"
    )
    return all_docs_df.select(
        "document.doc_id", coalesce("spans", array()).alias("spans")
    )


def _extract_matches(rule: CredentialPattern, rule_index: int) -> Column:
    """Return each match with its captured length and the distance from the previous match's end to its own end."""
    matches = arrays_zip(
        split("text", rule.pattern).alias("before"),
        regexp_extract_all("text", lit(rule.pattern), 0).alias("whole"),
        regexp_extract_all("text", lit(rule.pattern), 1).alias("part"),
    )

    def build_match_struct(match: Column, match_index: Column) -> Column:
        length = F.length(match["part"])
        return struct(
            lit(rule_index).alias("kind_no"),
            lit(rule.name).alias("kind"),
            lit(rule.role).cast("string").alias("role"),
            (
                lit(False) if rule.strong_from is None else length >= rule.strong_from
            ).alias("strong"),
            match_index.alias("match_no"),
            length.alias("length"),
            F.length(match["whole"]).alias("match_length"),
            (F.length(match["before"]) + F.length(match["whole"])).alias("advance"),
        )

    return transform(matches, build_match_struct)


def _find_candidate_spans(
    keyed_df: DataFrame, rules: Sequence[CredentialPattern], scope_delimiter: str
) -> DataFrame:
    """Return all candidate spans and their scopes. Offsets are running sums, as Spark does not expose match positions."""
    all_rules = [*rules, CredentialPattern("break", None, f"({scope_delimiter})")]
    matches_df = keyed_df.select(
        "document",
        inline(
            concat(*[_extract_matches(rule, i) for i, rule in enumerate(all_rules)])
        ),
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("document", "kind_no").orderBy("match_no")
    )
    scope_id = count_if(col("role").isNull()).over(
        Window.partitionBy("document").orderBy("end")
    )
    offsets_df = (
        matches_df.dropna(subset="length")
        .distinct()
        .repartition("document")
        .withColumn("end", end_offset)
    )
    start_offsets = {
        "start": col("end") - col("length"),
        "match_start": col("end") - col("match_length"),
    }
    scoped_df = offsets_df.withColumns({**start_offsets, "scope": scope_id})
    return scoped_df.dropna(subset="role").drop(
        "match_no", "length", "match_length", "advance"
    )


def _join_nearby_parts(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``partners`` by range-joining each candidate's start offset to the intervals around the other candidates.

    Binning offsets by ``max_distance`` characters turns this into an equi-join with a bounded number of
    candidates per join key, regardless of scope length.
    """
    lower_bound = col("start") - max_distance
    upper_bound = col("end") + max_distance
    intervals_df = candidates_df.select(
        "document",
        "scope",
        explode(
            sequence(
                floor(lower_bound / max_distance), floor(upper_bound / max_distance)
            )
        ).alias("bin"),
        col("role").alias("partner"),
        lower_bound.alias("low"),
        upper_bound.alias("high"),
    )
    joined_df = candidates_df.withColumn(
        "bin", floor(col("start") / max_distance)
    ).join(intervals_df, ["document", "scope", "bin"])
    partner_roles = sort_array(collect_set(nullif("partner", "role")))
    in_range_df = joined_df.filter(col("start").between(col("low"), col("high")))
    return in_range_df.groupBy(*candidates_df.columns).agg(
        partner_roles.alias("partners")
    )
