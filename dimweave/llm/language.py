"""Language identification by mixtures of languages.

A text is taken as a mixture: each of its letter trigrams comes from one of the
languages, in unknown proportions. Expectation-maximisation estimates the
proportions, and a penalised likelihood decides how many languages they cover.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dimweave.llm.texts import documents, map_texts, slices

#: Trigrams are hashed to this many slots, which bounds a language's profile.
SLOTS = 1 << 15
#: Log-likelihood that another language must add, per log of the number of trigrams.
PENALTY = 8.0
_STEPS = 12

# Lower-case ASCII letters and all bytes of other characters stay; the rest separates words.
_LETTERS = np.array([b if b >= 128 or chr(b).islower() else 0 for b in range(256)], "uint32")

_COUNTS = pa.schema([("lang", pa.string()), ("slot", pa.int32()), ("n", pa.int64())])
_FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("languages", pa.list_(pa.string())),
        ("shares", pa.list_(pa.float64())),
    ]
)


def trigram_counts(text: str) -> np.ndarray:
    """How often each slot's letter trigrams occur in a text; windows centred on a gap are left out."""
    letters = _LETTERS[np.frombuffer(f" {text.lower()} ".encode(), "uint8")]
    left, middle, right = letters[:-2], letters[1:-1], letters[2:]
    slots = ((left * 40503 + middle) * 40503 + right) * np.uint32(2654435761) >> np.uint32(17)
    return np.bincount(slots[middle > 0], minlength=SLOTS)


def language_profiles(
    docs: DataFrame, learn: Column | None = None, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """``lang, slot, n``: trigram counts of each language over all labelled texts.

    ``learn`` selects the rows to learn from. Rows without text or language
    are left out.
    """
    rows = docs if learn is None else docs.where(learn)
    rows = rows.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).dropna()

    def run(batches):
        held: dict[str, np.ndarray] = {}
        for part in (part for batch in batches for part in slices(batch)):
            texts = defaultdict(list)
            for lang, text in zip(*(column.to_pylist() for column in part.columns)):
                texts[lang].append(text)
            for lang, own in texts.items():
                held[lang] = held.get(lang, 0) + trigram_counts(" ".join(own))
        for lang, counts in held.items():
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slots)), pa.array(slots, pa.int32()), pa.array(counts[slots])], schema=_COUNTS
            )

    return rows.mapInArrow(run, from_arrow_schema(_COUNTS)).groupBy("lang", "slot").agg(F.sum("n").alias("n"))


def _mixture(log_p: np.ndarray, n: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """The languages (rows of ``log_p``) that make up trigrams seen ``n`` times, and their shares."""
    top = log_p.max(0)
    p = np.exp(log_p - top)
    total = n.sum()

    def fit(rows):
        share = np.full(len(rows), 1 / len(rows))
        for _ in range(_STEPS):
            share = share * (p[rows] @ (n / (share @ p[rows]))) / total
        return share, n @ np.log(share @ p[rows])

    alone = log_p @ n - top @ n
    chosen = np.array([alone.argmax()])
    share, likelihood = np.ones(1), alone.max()
    if len(log_p) > 1:
        everything, bound = fit(np.arange(len(log_p)))
        for extra in np.argsort(-everything):
            # Not even the full mixture adds enough to pay for one more language.
            if bound - likelihood <= penalty * np.log(total + 1):
                break
            if extra not in chosen:
                more, better = fit(rows := np.append(chosen, extra))
                if better - likelihood > penalty * np.log(total + 1):
                    chosen, share, likelihood = rows, more, better
    return chosen, share


def identify_languages(
    docs: DataFrame,
    profiles: DataFrame,
    penalty: float = PENALTY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Estimate each whole text's languages from profiles of ``language_profiles``.

    ``languages`` and ``shares`` describe the mixture, largest share first;
    ``lang_pred`` is its first language and ``score`` that share. A text that is
    null or has no letter is ``und`` with score 0, as is every text if the
    profiles are empty. Profiles hold at most ``SLOTS`` numbers per language.
    """
    table = profiles.toPandas()
    names = sorted(table["lang"].unique())
    counts = np.zeros((len(names), SLOTS))
    counts[np.searchsorted(names, table["lang"]) if names else [], table["slot"]] = table["n"]
    log_p = docs.sparkSession.sparkContext.broadcast(
        np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * SLOTS)).astype("float32")
    )

    def start():
        def of(text):
            n = trigram_counts(text) if text and names and any(map(str.isalpha, text)) else np.zeros(1)
            if not n.any():
                return "und", 0.0, [], []
            seen = np.flatnonzero(n)
            chosen, share = _mixture(log_p.value[:, seen].astype("float64"), n[seen].astype("float64"), penalty)
            order = np.argsort(-share, kind="stable")
            found = [names[i] for i in chosen[order]]
            shares = np.minimum(share[order], 1.0).tolist()
            return found[0], shares[0], found, shares

        def function(doc_ids, texts):
            columns = zip(*map(of, texts))
            return dict(zip(_FOUND.names, (doc_ids, *map(list, columns))))

        return function

    return map_texts(documents(docs, id_column, text_column), start, _FOUND)
