"""Score documents for toxicity based on the abusive clauses matched by the grammar."""

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    arrow_udf,
    col,
    exp,
    greatest,
    lit,
    log1p,
)
from pyspark.sql.pandas.types import from_arrow_type

from quartermill.functions.columns import let
from quartermill.llm.columns import null_to_empty
from quartermill.llm.toxicity.grammar import (
    ALPHABET,
    PRIOR_WEIGHTS,
    UNTARGETED,
    build_clause_grammar,
)
from quartermill.llm.toxicity.lexicon import Lexicon
from quartermill.llm.toxicity.transducer import Decoder

# Clauses end at sentence or line boundaries, except inside a quotation.
_CLAUSE = re.compile(r'(?:[^.!?;\n"“„«]+|"[^"\n]*"|[“„«][^“”„«»\n]*[“”»]|["“„«])+')
_TOKEN = re.compile(r"'(?:t|ll)\b|[^\W_]+|[\"“”„«»,:]")

_CLAUSES_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "probability": pa.float64(),
            "pattern": pa.list_(pa.string()),
        }
    )
)
# Keeps the evidence, -log(1 - p), finite for a clause with probability 1.
_MAX_PROBABILITY = 1 - 1e-12


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and grammar weights. The defaults suit English; ``fit_toxicity`` learns them from labels.

    Lexicon terms can also be harmless, so long texts accumulate untargeted matches by chance. Their evidence
    (in nats) counts only in excess of ``background`` per character. Targeted clauses always count in full.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    background: float = 0.0

    def clauses(self, text: Column | str) -> Column:
        """Return the lowercased ``text``, ``probability`` and ``pattern`` of every matched clause in the full text."""

        def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = _ClauseMatcher(self.lexicon, self.weights)
            for texts in batches:
                yield pa.array(
                    [list(matcher.clauses(content.as_py())) for content in texts],
                    _CLAUSES_TYPE,
                )

        return arrow_udf(match_clauses, from_arrow_type(_CLAUSES_TYPE))(
            null_to_empty(text)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``clauses`` for each row.

        The score is the probability that at least one clause is abusive. It depends only on the text, so null
        and duplicate ids have no effect. Null or empty text scores 0.
        """
        matched = docs.select("doc_id", "text", self.clauses("text").alias("clauses"))
        return matched.select(
            "doc_id", self._any_abusive(col("clauses")).alias("score"), "clauses"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.where(let(self.clauses("text"), self._any_abusive) < threshold)

    def _any_abusive(self, clauses: Column) -> Column:
        def sum_evidence(untargeted: bool) -> Column:
            selected = F.filter(
                clauses,
                lambda clause: arrays_overlap(clause.pattern, lit(UNTARGETED))
                == untargeted,
            )
            return aggregate(
                selected,
                lit(0.0),
                lambda acc, clause: acc - log1p(-_MAX_PROBABILITY * clause.probability),
            )

        excess_evidence = greatest(
            sum_evidence(True) - self.background * F.length("text"), lit(0.0)
        )
        return 1 - exp(-sum_evidence(False) - excess_evidence)


class _ClauseMatcher:
    """Runs the grammar only on clauses that contain a lexicon term, since no other clause can match."""

    def __init__(self, lexicon: Lexicon, weights: Mapping[str, float]):
        self._lexicon = lexicon
        self._decoder = Decoder(build_clause_grammar(), ALPHABET, weights)
        self._entries = ahocorasick.Automaton()
        for entry in (*lexicon.insults, *lexicon.harms, *lexicon.stems):
            self._entries.add_word(entry, (len(entry), entry in lexicon.stems))
        self._entries.make_automaton()

    def clauses(self, text: str) -> Iterator[tuple]:
        text = f" {text.lower()} ".replace("’", "'")
        match_ends = [
            end
            for end, (length, is_stem) in (
                self._entries.iter(text) if self._entries else ()
            )
            if not text[end - length].isalnum()
            and (is_stem or not text[end + 1].isalnum())
        ]
        for clause in _CLAUSE.finditer(text) if match_ends else ():
            if bisect_left(match_ends, clause.start()) < bisect_left(
                match_ends, clause.end()
            ):
                probability, pattern = self._decoder.best_path(
                    map(self._lexicon.readings, _TOKEN.findall(clause[0]))
                )
                if probability:
                    yield clause[0].strip(), probability, pattern
