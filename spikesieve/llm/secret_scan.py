"""Detect and mask credentials, including multi-part ones that are only recognisable in context.

A credential often consists of an identifier, a secret and an endpoint. A short password, user name
or host is inconclusive alone, so these weak candidates are reported only when a complementary part
occurs nearby in the same paragraph or section. Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    decode,
    encode,
    explode,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from spikesieve.functions.columns import (
    any_of,
    with_pushdown_barrier,
    holds,
    integer_divide,
)
from spikesieve.llm.frames import unique_column_name
from spikesieve.scratch import materialize

MAX_PAIR_DISTANCE = 200
MASK = "[REDACTED]"

# Roles of credential parts. A key is an unlabelled, random-looking string; a secret is labelled.
IDENTIFIER = "identifier"
SECRET = "secret"
KEY = "key"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule for one kind of credential part.

    Attributes:
        pattern: A regex whose only capture group is the part. The group must end the match.
        needs: Roles of which at least one must occur nearby. If empty, the part is always reported.
        shortest: The minimum part length. Shorter parts are dropped after matching.
        cues: Substrings used as a cheap prefilter. Every match contains at least one.
    """

    name: str
    pattern: str
    role: str
    needs: tuple[str, ...] = ()
    shortest: int = 1
    cues: tuple[str, ...] = ("",)

    def occurs_in(self, text: Column) -> Column:
        """Return whether the pattern matches anywhere in the text."""
        return any_of(map(text.contains, self.cues)) & text.rlike(self.pattern)


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME = "password|passwd|secret|token|api_?key"
_ACCOUNT_NAME = "user(?:_?name|_?id)?|login|account|client_?id|access_?key_?id"
_HOST_NAME = "host(?:name)?|server|endpoint"
_VALUE = "[A-Za-z0-9+/_.=-]"
# Java matches an enumerated character class much faster than one made of ranges.
_BASE64 = f"[{ascii_letters}{digits}+/]"
_HEX = f"[{digits}abcdef]"
_IPV4 = r"(?:\d{1,3}\.){3}\d{1,3}\b"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        rf"(?i:{_SECRET_NAME}){_ASSIGNMENT}({_VALUE}+)",
        SECRET,
        shortest=12,
        cues=(":", "="),
    ),
    CredentialPattern("access", "(AKIA[A-Z0-9]{14,})", IDENTIFIER, cues=("AKIA",)),
    CredentialPattern("hex", f"({_HEX}{{16,}})", KEY),
    CredentialPattern(
        "password",
        rf"""(?i:{_SECRET_NAME}|pwd){_ASSIGNMENT}(?!{_VALUE}{{12}}|[<\[{{$*%])([^\s"',;]{{4,}})""",
        SECRET,
        needs=(IDENTIFIER, ENDPOINT),
        cues=(":", "="),
    ),
    CredentialPattern(
        "url_password",
        r"://[^\s/:@]*+:([^\s/@]++)(?=@)",
        SECRET,
        needs=(IDENTIFIER, ENDPOINT),
        cues=("://",),
    ),
    CredentialPattern(
        "opaque",
        rf"(?<!{_BASE64})(?={_BASE64}{{32}})"
        rf"(?={_BASE64}*?[0-9])(?={_BASE64}*?[a-z])(?={_BASE64}*?[A-Z])({_BASE64}++={{0,2}})",
        KEY,
        needs=(IDENTIFIER,),
    ),
    CredentialPattern(
        "account",
        rf"(?:(?i:{_ACCOUNT_NAME}){_ASSIGNMENT}|://(?=[^\s/:@]++:[^\s/@]++@))([\w.@+-]++)",
        IDENTIFIER,
        needs=(SECRET, KEY),
    ),
    CredentialPattern(
        "endpoint",
        rf"(?:://(?:[^\s/@]++@)?|(?i:{_HOST_NAME}){_ASSIGNMENT}(?!\w++://)|(?<![\w.])(?={_IPV4}))"
        r"(\w[\w.-]*\w(?::\d++)?)",
        ENDPOINT,
        needs=(SECRET,),
    ),
)
STRONG_KINDS = tuple(rule.name for rule in CREDENTIAL_PATTERNS if not rule.needs)

# A scope ends before a blank line or a [section] heading.
_SCOPE_END = CredentialPattern(
    "scope", r"(\n)(?=\h*+(?:\[[^\]\n]*+\]\h*+)?\r?\n)", "scope"
)
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def find_secrets(
    df: DataFrame,
    text_col: str = "text",
    reach: int = MAX_PAIR_DISTANCE,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of each finding in the full text.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by
    start, then in ``CREDENTIAL_PATTERNS`` order; spans of different kinds may overlap. Null and
    empty texts have no spans. No key column is required, and each duplicate row gets its own spans.

    Args:
        reach: The maximum number of characters between two parts of one credential.
        whole_assignments: Start an ``assign`` span at the secret's name instead of at its value.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    empty_spans = array().cast(_SPANS_TYPE)
    df = df.drop("spans")
    needs_scan = _may_contain_secrets(col(text_col))
    row_id_col = unique_column_name(df, "row")
    # Only rows flagged by the prefilter are assigned ids, materialized and shuffled.
    flagged_df = df.filter(needs_scan).withColumn(
        row_id_col, monotonically_increasing_id()
    )
    flagged_df = materialize(flagged_df, "suspects")

    candidates_df = _extract_candidates(
        flagged_df.select(col(row_id_col).alias("row"), col(text_col).alias("text"))
    )
    findings_df = _confirm_candidates(materialize(candidates_df, "parts"), reach)
    kind_names = lit([rule.name for rule in CREDENTIAL_PATTERNS])
    if whole_assignments:
        assignment_start = when(kind_names[col("kind")] == "assign", col("match_start"))
        findings_df = findings_df.withColumn(
            "start", coalesce(assignment_start, "start")
        )
    sorted_spans = sort_array(collect_set(struct("start", "kind", "end")))
    spans = transform(
        sorted_spans, lambda s: struct(kind_names[s["kind"]], s["start"], s["end"])
    )
    spans_df = findings_df.groupBy(col("row").alias(row_id_col)).agg(
        spans.cast(_SPANS_TYPE).alias("spans")
    )

    scanned_df = flagged_df.join(spans_df, row_id_col, "left").withColumn(
        "spans", coalesce("spans", empty_spans)
    )
    return (
        df.filter(~needs_scan)
        .withColumn("spans", empty_spans)
        .union(scanned_df.drop(row_id_col))
    )


def mask_secrets(
    df: DataFrame,
    text_col: str = "text",
    reach: int = MAX_PAIR_DISTANCE,
    mask: str = MASK,
) -> DataFrame:
    """Run ``find_secrets`` and replace each contiguous range covered by spans with a single mask.

    Span offsets refer to the original text. Texts without spans, including nulls, are unchanged.
    """
    df = find_secrets(df, text_col, reach)
    layout_col = unique_column_name(df, "cut")
    has_spans = size("spans") > 0
    # UTF-32 is fixed-width, so a substring can be extracted without scanning the preceding text.
    layout = struct(
        encode(make_valid_utf8(text_col), "UTF-32").alias("wide"),
        array_append(col("spans.start"), length(text_col).cast("long") + 1).alias(
            "starts"
        ),
        sort_array(col("spans.end")).alias("ends"),
    )
    utf32_text, starts, ends = (
        col(layout_col)[field] for field in ("wide", "starts", "ends")
    )

    def build_masked_segment(end: Column, index: Column) -> Column:
        """Return the mask plus the text from ``end`` to the next start, or null if there is no gap.

        Starts and ends are sorted independently, so no span covers such a gap.
        """
        gap_length = starts[index + 1] - end
        # The leading space prevents a U+FEFF in the text from being read as a byte order mark.
        prefix = encode(lit(f" {mask}"), "UTF-32")
        segment = decode(
            concat(prefix, substring(utf32_text, 4 * end + 1, 4 * gap_length)), "UTF-32"
        )
        return when(gap_length > 0, substr(segment, lit(2)))

    masked_text = concat_ws(
        "", left(text_col, starts[0]), transform(ends, build_masked_segment)
    )
    df = df.withColumn(layout_col, with_pushdown_barrier(when(has_spans, layout)))
    return df.withColumn(
        text_col, when(has_spans, masked_text).otherwise(col(text_col))
    ).drop(layout_col)


def _may_contain_secrets(text: Column) -> Column:
    """Prefilter texts: every finding is either strong or in a pair that has a secret or a key."""
    prefilter_rules = (
        rule
        for rule in CREDENTIAL_PATTERNS
        if not rule.needs or rule.role in (SECRET, KEY)
    )
    return holds(any_of(rule.occurs_in(text) for rule in prefilter_rules))


def _extract_candidates(texts_df: DataFrame) -> DataFrame:
    """Return the ``row``, ``scope``, ``kind``, ``start`` and ``end`` of each candidate.

    ``kind`` is an index into ``CREDENTIAL_PATTERNS``. ``match_start`` is the start offset of the
    full regex match, which ends with the candidate.
    """

    def compute_match_lengths(rule: CredentialPattern) -> Column:
        pattern = lit(rule.pattern)
        segments = {
            "gap": split("text", pattern),
            "match": regexp_extract_all("text", pattern, 0),
            "part": regexp_extract_all("text", pattern, 1),
        }
        lengths = arrays_zip(
            *(
                transform(values, length).alias(name)
                for name, values in segments.items()
            )
        )
        return when(rule.occurs_in(col("text")), lengths)

    rules = (*CREDENTIAL_PATTERNS, _SCOPE_END)
    kind = col("kind")
    # Spark does not return match offsets, so derive them as running sums of gap and match lengths.
    running_window = Window.partitionBy("row", "kind").orderBy("number")
    end = F.sum(col("length.gap") + col("length.match")).over(running_window)
    is_scope_end = kind == len(CREDENTIAL_PATTERNS)
    scope = count_if(is_scope_end).over(Window.partitionBy("row").orderBy("start"))
    return (
        texts_df.select(
            "row",
            posexplode(array(*map(compute_match_lengths, rules))).alias(
                "kind", "lengths"
            ),
        )
        .select("row", "kind", posexplode("lengths").alias("number", "length"))
        .filter(col("length.match").isNotNull())
        .repartition("row")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length.part"))
        .withColumn("match_start", col("end") - col("length.match"))
        .drop("number", "length")
        .filter(
            col("end") - col("start") >= lit([rule.shortest for rule in rules])[kind]
        )
        .withColumn("scope", scope)
        .filter(~is_scope_end)
    )


def _confirm_candidates(candidates_df: DataFrame, reach: int) -> DataFrame:
    """Keep strong candidates, and weak ones with a complementary part within ``reach`` characters.

    This binned range join avoids enumerating pairs. Offsets are grouped into bins, and the parts of
    each role in a bin are aggregated to their minimum start and maximum end. A candidate's search
    range is wider than a bin, so it overlaps that extent if and only if it overlaps one of the parts.
    """

    def explode_bins(low: Column, high: Column) -> Column:
        return explode(
            sequence(integer_divide(low, reach), integer_divide(high, reach))
        )

    kind = col("kind")
    start = col("start")
    end = col("end")
    needed_roles = array(
        *(lit(list(rule.needs)).cast("array<string>") for rule in CREDENTIAL_PATTERNS)
    )[kind]
    join_keys = ["row", "scope", "role", "cell"]
    extents_df = (
        candidates_df.withColumn(
            "role", lit([rule.role for rule in CREDENTIAL_PATTERNS])[kind]
        )
        .withColumn("cell", explode_bins(start, end))
        .groupBy(*join_keys)
        .agg(F.min(start).alias("first"), F.max(end).alias("last"))
    )
    matched_df = (
        candidates_df.withColumn("role", explode(needed_roles))
        .withColumn("cell", explode_bins(start - reach, end + reach))
        .join(extents_df, join_keys)
        .filter((col("first") <= end + reach) & (col("last") >= start - reach))
    )
    return candidates_df.filter(size(needed_roles) == 0).union(
        matched_df.select(*candidates_df.columns)
    )
