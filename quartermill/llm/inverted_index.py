"""A positional inverted index, stored as Parquet, with exact phrase and proximity search.

Each task indexes its own input partition and writes the postings clustered by term, so building the index
needs no shuffle and each posting list is distributed across files. A search shifts each posting list by the
term's offset in the phrase and intersects the lists, starting with the rarest term. All intersections are
keyed by document and position, so frequent words or passages cannot cause join skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quartermill.functions.columns import named_struct
from quartermill.llm.columns import ascii_lower
from quartermill.operators.relational import add_row_number
from quartermill.operators.skew import skew_join_with_size_check
from quartermill.sources.scratch import new_scratch_path, stage

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = r"[\p{Alnum}\P{ASCII}]++"

_CANDIDATE_KEYS = ("phrase_id", "doc_id", "start")
# Maximum number of 64-bit words in the candidate document bitmap, regardless of corpus size.
_BITMAP_WORDS = 2**20


def index_terms(text: Column | str) -> Column:
    """Tokenize text into index terms, lowercasing ASCII letters only. Returns null for null text."""
    return regexp_extract_all(ascii_lower(text), lit(_WORD), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index with one ``postings`` row per word occurrence: ``doc_id``, 0-based ``position`` and ``term``."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, terms: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index the full ``text`` by ``doc_id`` and write it to a new directory, a scratch path by default.

        Rows with null or empty text, or a null id, produce no postings. Rows that share an id are assumed
        to be duplicates of one document. If the search phrases are known in advance, pass their ``terms`` to
        index only those; the index finds the same matches but cannot provide word counts.
        """
        path = path or new_scratch_path(docs.sparkSession, "postings")
        valid_docs = docs.where(col("doc_id").isNotNull())
        postings = valid_docs.select(
            "doc_id", posexplode(index_terms("text")).alias("position", "term")
        )
        if terms is not None:
            postings = cls(postings)._lists(terms)
        # Sorting by the term's hash lets Spark use radix sort and still clusters the postings by term.
        postings.sortWithinPartitions(F.hash("term")).write.parquet(path)
        return cls(docs.sparkSession.read.schema(postings.schema).parquet(path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def word_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for each document with at least one word."""
        return self.postings.groupBy("doc_id").agg(
            (F.max("position").cast("long") + 1).alias("n_words")
        )

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Find all occurrences of each phrase, given as a unique ``phrase_id`` and an array of ``terms``.

        Terms must occur in order, with at most ``slack`` intervening words in total. Returns one row per
        ``phrase_id``, ``doc_id`` and ``start``; ``end`` is the exclusive end position of the shortest match,
        and ``gap`` is its number of intervening words. A phrase with no terms never matches.
        """
        if slack < 0:
            raise ValueError("slack must not be negative")
        phrase_terms = self._slots(phrases)
        gaps = explode(sequence(lit(0), lit(slack)))

        rare_index = PositionalIndex(
            stage(self._lists(phrase_terms.where(col("rarity") <= 2)), "rare")
        )
        rarest_terms = phrase_terms.where(col("rarity") == 1).select(
            "term", "phrase_id", "offset"
        )
        anchors = skew_join_with_size_check(
            rare_index.postings, rarest_terms, ["term"], "inner"
        ).withColumn("gap", gaps)
        starts = anchors.withColumn(
            "start", col("position") - col("offset") - col("gap")
        ).select(*_CANDIDATE_KEYS)

        next_rarest_terms = phrase_terms.where(col("rarity") == least(lit(2), "length"))
        candidates = stage(
            rare_index._intersect(starts, next_rarest_terms, gaps)
            .select(*_CANDIDATE_KEYS)
            .distinct(),
            "candidates",
        )
        return _filter_complete_matches(
            self.narrowed_to(candidates)._intersect(candidates, phrase_terms, gaps)
        )

    def narrowed_to(
        self, docs: DataFrame, bitmap_words: int = _BITMAP_WORDS
    ) -> "PositionalIndex":
        """Prefilter postings to the given ``doc_id`` values with a single-hash Bloom filter.

        This avoids shuffling the long posting lists of common terms. The bitmap has a fixed size, so it can
        always be broadcast. At the default size, ten million ids give a false positive rate of about 1 in 7.
        """
        doc_hash = xxhash64("doc_id")
        word_index = pmod(shiftright(doc_hash, 6), lit(bitmap_words))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), doc_hash.bitwiseAND(63).cast("int")
        )
        bitmap = docs.groupBy(word_index.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
        is_set = (word_index == col("word")) & (col("bits").bitwiseAND(bit_mask) != 0)
        return PositionalIndex(
            self.postings.join(broadcast(bitmap), is_set, "left_semi")
        )

    def _slots(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, with its ``offset`` and frequency rank (``rarity``, 1 is rarest)."""
        terms = posexplode("terms").alias("offset", "term")
        phrase_terms = phrases.select("phrase_id", size("terms").alias("length"), terms)
        frequencies = stage(
            self._lists(phrase_terms).groupBy("term").count(), "frequencies"
        )
        order_by = [asc_nulls_first("count"), "offset"]
        return stage(
            add_row_number(
                skew_join_with_size_check(phrase_terms, frequencies, ["term"]),
                ["phrase_id"],
                order_by,
                "rarity",
            ),
            "slots",
        )

    def _lists(self, phrase_terms: DataFrame) -> DataFrame:
        return skew_join_with_size_check(
            self.postings, phrase_terms.select("term").distinct(), ["term"], "left_semi"
        )

    def _intersect(
        self, candidates: DataFrame, phrase_terms: DataFrame, gaps: Column
    ) -> DataFrame:
        """Return each candidate's phrase terms that have a posting at ``start + offset + gap``."""
        phrase_terms = phrase_terms.select("phrase_id", "length", "offset", "term")
        expected = skew_join_with_size_check(
            candidates, phrase_terms, ["phrase_id"], "inner"
        ).withColumn("gap", gaps)
        expected = expected.withColumn(
            "position", col("start") + col("offset") + col("gap")
        )
        return expected.join(
            self._lists(phrase_terms), ["doc_id", "position", "term"], "left_semi"
        )


def _filter_complete_matches(term_hits: DataFrame) -> DataFrame:
    """Keep candidates that match every term in order. Greedily taking each term's earliest posting suffices."""

    def advance_match(state: Column, hit: Column) -> Column:
        in_order = when(hit.offset == 0, hit.gap == 0).otherwise(hit.gap >= state.gap)
        next_state = named_struct(filled=state.filled + 1, gap=hit.gap)
        return when((hit.offset == state.filled) & in_order, next_state).otherwise(
            state
        )

    sorted_hits = sort_array(collect_list(struct("offset", "gap")))
    final_state = aggregate(
        sorted_hits, named_struct(filled=lit(0), gap=lit(0)), advance_match
    )
    candidates = term_hits.groupBy(*_CANDIDATE_KEYS, "length").agg(
        final_state.alias("outcome")
    )
    end = col("start") + col("length") + col("outcome.gap")
    return candidates.where(col("outcome.filled") == col("length")).select(
        *_CANDIDATE_KEYS, end.alias("end"), "outcome.gap"
    )
