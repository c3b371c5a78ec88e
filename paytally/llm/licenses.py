"""Licence notice detection using a positional index of each template's rarest words.

The scan is a single projection of built-in functions, with no shuffle or Python UDFs.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    col,
    concat,
    contains,
    create_map,
    flatten,
    forall,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from paytally.llm.corpus import select_texts
from paytally.llm.license_templates import NOTICES, PHRASES, LicenseTemplate

# Matches runs of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Number of highest-IDF words to index per template.
INDEXED_WORDS = 5


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = PHRASES + NOTICES,
    min_score: float = 0.7,
) -> DataFrame:
    """Find all occurrences of the licence templates in each document.

    Rare licence words in the text are looked up in the index. Each posting votes for a template
    start position based on the word's offset in that template, and a position with at least two
    votes becomes a candidate. A candidate matches if it contains all key phrases and scores at
    least ``min_score``. Matching ignores ASCII case and ASCII punctuation.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text
    has no words and no matches.

    Args:
        min_score: Minimum IDF-weighted fraction of a template's words that must be present.

    Returns:
        ``doc_id``, ``n_words`` and ``matches``, ordered by start position. Each match has a
        ``label``, a ``template`` index, a zero-based ``start`` word offset and a ``score``.
    """
    index = _TemplateIndex(templates)
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    words = col("words")
    proposals = col("proposals")
    repeated_proposals = array_distinct(
        F.filter(proposals, lambda x, i: x == get(proposals, i + 1))
    )
    scored_candidates = transform(
        transform(
            repeated_proposals, lambda proposal: index.candidate(words, proposal)
        ),
        index.verified,
    )
    return (
        select_texts(docs)
        .select(
            "doc_id",
            regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("proposals", index.proposals(words))
        .select(
            "doc_id",
            size(words).cast("long").alias("n_words"),
            F.filter(
                scored_candidates, lambda match: match["score"] >= min_score
            ).alias("matches"),
        )
    )


def concat_labels(matches: Column) -> Column:
    """Return the distinct match labels as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")


class _TemplateIndex:
    """Templates and their postings, embedded in the query plan as literals.

    A proposal is a vote encoded as a single integer, ``start * template count + template index``,
    so that sorting makes identical votes adjacent.
    """

    def __init__(self, templates: Sequence[LicenseTemplate]):
        template_words = [_words(template.notice) for template in templates]
        if not template_words or min(map(len, template_words)) < 2:
            raise ValueError("there must be templates, each of at least two words")
        doc_frequency = Counter(word for words in template_words for word in set(words))
        idf = {
            word: math.log(1 + len(templates) / count)
            for word, count in doc_frequency.items()
        }

        self._count = len(templates)
        self._postings = defaultdict(list)
        for template_id, words in enumerate(template_words):
            ranked_words = sorted(
                enumerate(words), key=lambda entry: (-idf[entry[1]], -len(entry[1]))
            )
            for position, word in ranked_words[:INDEXED_WORDS]:
                self._postings[word].append(template_id - position * self._count)
        self._templates = array(
            *[_template_literal(template, idf) for template in templates]
        )

    def proposals(self, words: Column) -> Column:
        """Return sorted proposals, one per posting of each indexed word in the text."""
        postings = create_map(
            *[lit(item) for pair in self._postings.items() for item in pair]
        )
        positions = transform(
            words, lambda word, pos: when(word.isin(*self._postings), pos)
        )

        def get_proposals_at(pos: Column) -> Column:
            return transform(
                postings[words[pos]],
                lambda posting: pos.cast("long") * self._count + posting,
            )

        return sort_array(
            flatten(transform(array_compact(positions), get_proposals_at))
        )

    def candidate(self, words: Column, proposal: Column) -> Column:
        """Decode a proposal's template and start, and extract the passage with slack on each side."""
        template_id = pmod(proposal, lit(self._count)).cast("int")
        start = ((proposal - template_id) / self._count).cast("int")
        template = self._templates[template_id]
        passage_start = greatest(start - template["slack"], lit(0))
        passage_end = start + size(template["words"]) + template["slack"]
        return struct(
            template_id.alias("template"),
            greatest(start, lit(0)).cast("long").alias("start"),
            F.slice(words, passage_start + 1, passage_end - passage_start).alias(
                "passage"
            ),
        )

    def verified(self, candidate: Column) -> Column:
        """Score a candidate against its template. The score is null if a key phrase is missing."""
        template = self._templates[candidate["template"]]
        passage = candidate["passage"]
        padded_text = concat(lit(" "), array_join(passage, " "), lit(" "))
        has_key_phrases = forall(
            template["key_phrases"], lambda phrase: contains(padded_text, phrase)
        )
        matched_weights = zip_with(
            template["words"],
            template["weights"],
            lambda word, weight: when(array_contains(passage, word), weight).otherwise(
                0.0
            ),
        )
        return struct(
            template["label"].alias("label"),
            candidate["template"].alias("template"),
            candidate["start"].alias("start"),
            when(
                has_key_phrases,
                _array_sum(matched_weights) / _array_sum(template["weights"]),
            ).alias("score"),
        )


def _template_literal(template: LicenseTemplate, idf: dict[str, float]) -> Column:
    words = _words(template.notice)
    phrases = [_words(phrase) for phrase in template.key_phrases] or [words]
    num_optional_words = max(0, len(words) - sum(map(len, phrases)))
    return struct(
        lit(template.label).alias("label"),
        lit(words).alias("words"),
        lit([idf[word] for word in words]).alias("weights"),
        lit([f" {' '.join(phrase)} " for phrase in phrases]).alias("key_phrases"),
        lit(num_optional_words // 2).alias("slack"),
    )


def _words(text: str) -> list[str]:
    return re.findall(
        _WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
