"""Tokenization for the toxicity tagger, and weak token labels derived from document labels.

A token is labelled toxic if its document is toxic and it begins with a *cue*: a word or stem that
is far more frequent in toxic documents than in clean ones.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    substring,
)

from paytally.llm.chunks import (
    Columns,
    to_list_array,
    map_chunks,
    lengths_to_offsets,
    concat_ranges,
)
from paytally.llm.words import LOWERCASE_ALPHANUMERIC_TABLE, Words, hash_strings, mix64
from paytally.session import materialize_as_table

NUM_FEATURES = 1 << 20
STEM_LENGTHS = (4, 5, 6, 7, 8)
FEATURES_PER_TOKEN = len(STEM_LENGTHS) + 2

# Minimum toxic-to-clean frequency ratio of a cue, which must also occur in multiple toxic documents.
MIN_LIFT = 10
# Approximate number of words across the vocabulary expected to qualify as cues by chance.
FALSE_CUE_TOLERANCE = 0.05
MAX_CUES = 100_000
_PASSAGE_TOKENS = 12


@dataclass(frozen=True)
class Tokens:
    """Lowercased words with surrounding punctuation stripped, including non-ASCII punctuation.

    Attributes:
        forms: The vocabulary. Each form ends in a space to distinguish whole words from stems.
        numbers: Each token's index into ``forms``.
    """

    words: Words
    forms: pa.Array
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.of(texts, LOWERCASE_ALPHANUMERIC_TABLE)
        vocabulary, form_indices = words.vocabulary()
        trimmed = pc.utf8_trim(
            pc.utf8_lower(vocabulary.cast(pa.string())), "¡¿«»‹›‘’‚“”„…–— "
        )
        return cls(words, pc.binary_join_element_wise(trimmed, "", " "), form_indices)

    def follows(self) -> np.ndarray:
        return self.words.positions > 0

    def stems(self) -> list[pa.Array]:
        """Return the full forms, followed by their prefixes at each stem length."""
        return [
            self.forms,
            *[pc.utf8_slice_codeunits(self.forms, 0, n) for n in STEM_LENGTHS],
        ]

    def features(self) -> np.ndarray:
        """Return one row of feature indices per form: its hashed stems and the bias feature 0."""
        hashed_stems = [
            hash_strings(stems) % np.uint64(NUM_FEATURES - 1) + 1
            for stems in self.stems()
        ]
        return np.column_stack(
            [*hashed_stems, np.zeros(len(self.forms), np.uint64)]
        ).astype(np.int32)


def find_cues(examples: DataFrame) -> pa.Array:
    """Return up to ``MAX_CUES`` top-scoring cues in ``examples`` (``doc_id``, ``text``, ``toxic``).

    A word's count is its number of distinct left or right contexts, whichever is smaller, so
    duplicated and repetitive text does not inflate it.
    """
    schema = "doc_id bigint, toxic boolean, form string, before bigint, after bigint"
    context_count = least(count_distinct("before"), count_distinct("after"))
    form_counts = materialize_as_table(
        map_chunks(examples, _extract_contexts, schema)
        .groupBy("form", "toxic")
        .agg(
            context_count.alias("n"),
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
        )
    )
    totals = dict(form_counts.groupBy("toxic").sum("n").collect())
    if len(totals) < 2:
        return pa.array([], pa.string())

    base_rate = totals[True] / sum(totals.values())
    stems = array("form", *[substring("form", 1, length) for length in STEM_LENGTHS])
    # Log-likelihood ratio of the observed counts against the toxic base rate.
    log_likelihood_ratio = (
        f"hits * ln(hits / (hits + misses) / {base_rate}D)"
        f" + if(misses = 0, 0, misses * ln(misses / (hits + misses) / {1 - base_rate}D))"
    )
    cues = (
        form_counts.withColumn("cue", explode(array_distinct(stems)))
        .groupBy("cue")
        .agg(
            expr("sum(if(toxic, n, 0)) AS hits"),
            expr("sum(if(toxic, 0, n)) AS misses"),
            expr(
                "min(if(toxic, first, null)) < max(if(toxic, last, null)) AS widespread"
            ),
        )
        .where(
            f"widespread AND hits * {1 - base_rate}D >= {MIN_LIFT} * misses * {base_rate}D"
        )
        .withColumn("surprise", expr(log_likelihood_ratio))
        .where(col("surprise") >= np.log(form_counts.count() / FALSE_CUE_TOLERANCE))
        .orderBy(desc("surprise"), "cue")
        .limit(MAX_CUES)
    )
    return cues.toArrow()["cue"].combine_chunks()


def build_labelled_passages(examples: DataFrame, cues: pa.Array) -> DataFrame:
    """Build short training passages with ``features``, ``tags`` and a sampling key, ``lot``.

    Includes every passage that contains a cue, from both toxic and clean documents, plus the middle
    passage of each document as an example of ordinary text.
    """
    schema = "lot bigint, features array<int>, tags array<int>"
    return map_chunks(examples, partial(_extract_passages, cues=cues), schema)


def _extract_contexts(chunk: pa.RecordBatch) -> Columns:
    tokens = Tokens.of(chunk["text"])
    hashes = hash_strings(tokens.forms).view(np.int64)[tokens.numbers]
    return {
        "doc_id": chunk["doc_id"].take(tokens.words.owners),
        "toxic": chunk["toxic"].take(tokens.words.owners),
        "form": tokens.forms.take(tokens.numbers),
        "before": np.roll(hashes, 1) * tokens.follows(),
        "after": np.roll(hashes, -1) * (tokens.words.remaining > 1),
    }


def _extract_passages(chunk: pa.RecordBatch, cues: pa.Array) -> Columns:
    tokens = Tokens.of(chunk["text"])
    words = tokens.words
    has_cue = np.any(
        [np.asarray(pc.is_in(stems, cues)) for stems in tokens.stems()], axis=0
    )
    has_cue = has_cue[tokens.numbers]
    tags = has_cue & np.asarray(chunk["toxic"])[words.owners]

    starts = np.flatnonzero(words.positions % _PASSAGE_TOKENS == 0)
    middle_starts = (
        words.counts[words.owners[starts]] // 2 // _PASSAGE_TOKENS * _PASSAGE_TOKENS
    )
    starts = starts[
        np.logical_or.reduceat(has_cue, starts)
        | (words.positions[starts] == middle_starts)
    ]
    lengths = np.minimum(words.remaining[starts], _PASSAGE_TOKENS)
    token_indices = concat_ranges(starts, lengths)
    offsets = lengths_to_offsets(lengths)
    doc_ids = chunk["doc_id"].to_numpy().view(np.uint64)[words.owners[starts]]
    features = tokens.features()[tokens.numbers[token_indices]].ravel()
    return {
        "lot": mix64(mix64(doc_ids) + words.positions[starts].view(np.uint64)).view(
            np.int64
        ),
        "features": to_list_array(offsets * FEATURES_PER_TOKEN, features),
        "tags": to_list_array(offsets, tags[token_indices].astype(np.int32)),
    }
