"""Detect secrets in text and link the components of each credential.

A credential has up to three components: an identifier, a secret and an endpoint. Strong patterns
are specific enough to be reported on their own. Weak patterns, such as a user name, a host or forty
random characters, are common and are reported only near a complementary component. The scan returns
offsets only, never the secret values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    bool_and,
    col,
    concat,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    min_by,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from paytally.llm.corpus import deduplicate_by_id, select_texts
from paytally.session import materialize_as_table

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class SecretPattern:
    """Detection rule for one kind of credential component.

    Attributes:
        pattern: A Java regex that ends with its only capture group, which captures the component.
        shortest: Minimum component length in characters. Shorter components are dropped.
        needs: For a weak pattern, the roles it can link to. Two weak components must each list the
            other's role, and every link involves a secret.
    """

    kind: str
    role: str
    pattern: str
    shortest: int = 1
    needs: tuple[str, ...] = ()


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_BASE64_CHAR = r"[A-Za-z0-9+/]"
_URL_USER = r"[\w.%-]{1,64}"
_URL_PASSWORD = r"[^\s/@]{1,128}"

# Patterns for credentials in configuration files, source code and connection strings.
STRONG_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}({_VALUE_CHAR}+)",
        8,
    ),
    SecretPattern("access", IDENTIFIER, r"(AKIA[A-Z0-9]{12,})"),
    SecretPattern("hex", SECRET, r"([0-9a-f]{32,})"),
)
WEAK_PATTERNS = (
    SecretPattern(
        "random",
        SECRET,
        rf"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{30}})"
        rf"(?={_BASE64_CHAR}*?[0-9])(?={_BASE64_CHAR}*?[a-z])(?={_BASE64_CHAR}*?[A-Z])"
        rf"({_BASE64_CHAR}{{30,88}}+(?!{_BASE64_CHAR})={{0,2}})",
        needs=(IDENTIFIER,),
    ),
    SecretPattern(
        "password",
        SECRET,
        rf"""(?i:p(?<![a-z]p)(?:assword|asswd|ass|wd)){_ASSIGNMENT}([^\s"',;]{{4,}})""",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    SecretPattern(
        "url_password",
        SECRET,
        rf"://{_URL_USER}:({_URL_PASSWORD})(?=@)",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    SecretPattern(
        "url_user",
        IDENTIFIER,
        rf"://({_URL_USER})(?=:{_URL_PASSWORD}@)",
        needs=(SECRET,),
    ),
    SecretPattern("session_key", IDENTIFIER, r"(ASIA[A-Z0-9]{12,})", needs=(SECRET,)),
    SecretPattern(
        "user",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|(?:client|account|app)_?id){_ASSIGNMENT}([\w.@-]{{2,}})",
        needs=(SECRET,),
    ),
    SecretPattern(
        "endpoint",
        ENDPOINT,
        rf"(?:://(?:{_URL_USER}(?::{_URL_PASSWORD})?@)?|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT})"
        r"([A-Za-z0-9][A-Za-z0-9.-]++(?!://)(?::[0-9]{1,5})?)",
        needs=(SECRET,),
    ),
)
SECRET_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# A scope ends at a blank line, an INI section header or a YAML document marker.
_SCOPE_END = SecretPattern("scope_end", "", r"(\n)(?=[\x20\t\r]*+\n|\[|---)")


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    max_distance: int = 200,
) -> DataFrame:
    """Return all strong matches, plus weak matches that have a complementary component nearby.

    Matches of one pattern are leftmost and non-overlapping; different patterns may overlap. A weak
    match with the same span as a strong one is dropped as redundant. Null and empty texts have no
    findings. Rows without an id are dropped, and the rest are deduplicated by id.

    Args:
        max_distance: Maximum distance in characters between the start offsets of linked components.
            They must also share a scope and must not overlap.

    Returns:
        ``doc_id``, ``kind``, ``role``, ``start`` and ``end`` (zero-based code point offsets, end
        exclusive), ``match_start`` (start of the full match, including any prefix such as
        ``token=``) and, for weak matches, ``linked_to`` (start of the nearest linked component).
    """
    matches_df = materialize_as_table(
        _find_matches(select_texts(deduplicate_by_id(docs)), patterns)
    )
    finding_cols = ["doc_id", "kind", "role", "start", "end", "match_start"]
    # Join on bins of width max_distance to bound the number of candidates per match.
    offset_bin = floor(col("start") / max_distance)
    candidates_df = matches_df.select(
        "doc_id",
        "scope",
        explode(array(offset_bin - 1, offset_bin, offset_bin + 1)).alias("cell"),
        struct("role", "weak", "needs", "start", "end").alias("other"),
    )
    distance = F.abs(col("other.start") - col("start"))
    linked_df = (
        matches_df.where("weak")
        .withColumn("cell", offset_bin)
        .join(candidates_df, ["doc_id", "scope", "cell"])
        .where(array_contains("needs", col("other.role")) & (distance <= max_distance))
        .where("NOT other.weak OR array_contains(other.needs, role)")
        .where("other.end <= start OR other.start >= end")
        .groupBy(*finding_cols)
        .agg(min_by("other.start", struct(distance, "other.start")).alias("linked_to"))
    )
    return (
        matches_df.where("NOT weak")
        .select(*finding_cols)
        .unionByName(linked_df, allowMissingColumns=True)
    )


def _find_matches(corpus: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Return the matches of all patterns, with their offsets and scope index."""
    # Most texts contain no secret, so skip the patterns that depend on one for those texts.
    primary_patterns = [
        pattern for pattern in patterns if pattern.role == SECRET or not pattern.needs
    ]
    dependent_patterns = [
        pattern for pattern in patterns if pattern not in primary_patterns
    ] + [_SCOPE_END]
    primary_matches = col("found")
    all_matches = when(
        size(primary_matches) > 0,
        concat(primary_matches, *map(_matches, dependent_patterns)),
    )

    kind_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    span_window = Window.partitionBy("doc_id", "start", "end")
    is_scope_end = col("kind") == _SCOPE_END.kind
    return (
        corpus.withColumn("found", concat(*map(_matches, primary_patterns)))
        .select("doc_id", inline(all_matches))
        .repartition("doc_id")
        .withColumn("end", F.sum("advance").over(kind_window))
        .where("width >= shortest")
        .withColumns({"start": col("end") - col("width"), "weak": size("needs") > 0})
        .withColumn("match_start", col("end") - col("match_width"))
        .withColumn("scope", count_if(is_scope_end).over(doc_window))
        .withColumn("redundant", col("weak") & ~bool_and("weak").over(span_window))
        .where(~is_scope_end & ~col("redundant"))
        .select(
            "doc_id",
            "scope",
            "kind",
            "role",
            "weak",
            "needs",
            "start",
            "end",
            "match_start",
        )
    )


def _matches(shape: SecretPattern) -> Column:
    """Extract each match's full length, capture length and end offset relative to the previous end.

    Spark does not expose match offsets, so the text preceding each match is extracted as well.
    """
    captures = regexp_extract_all("text", lit(shape.pattern), 1)
    full_matches = regexp_extract_all("text", lit(shape.pattern), 0)
    prefixed_matches = regexp_extract_all(
        "text", lit(rf"\G(?s:.*?)(?:{shape.pattern})"), 0
    )

    def build_match_struct(match: Column, index: Column) -> Column:
        return struct(
            lit(shape.kind).alias("kind"),
            lit(shape.role).alias("role"),
            lit(list(shape.needs)).cast("array<string>").alias("needs"),
            lit(shape.shortest).alias("shortest"),
            index.alias("number"),
            length(match["part"]).alias("width"),
            length(match["whole"]).alias("match_width"),
            length(match["stretch"]).alias("advance"),
        )

    zipped_matches = arrays_zip(
        captures.alias("part"),
        full_matches.alias("whole"),
        prefixed_matches.alias("stretch"),
    )
    matches = transform(zipped_matches, build_match_struct)
    return when(col("text").rlike(shape.pattern), matches).otherwise(array())
