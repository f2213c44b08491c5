"""Language identification in two steps: first the family, then the language within it.

A text's profile counts its letter pairs and triples, hashed into a fixed number of places. Linear
support vector machines tell families apart, and within a family one machine for each pair of
languages votes, so that a machine only has to separate two closely related languages.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import add_columns

#: ISO 639-1 codes by language family. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "celtic": ["br", "cy", "ga", "gd"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "tt", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"],
    "iranian": ["fa", "ku", "ps", "tg"],
    "semitic": ["am", "ar", "he", "mt"],
    "dravidian": ["kn", "ml", "ta", "te"],
    "malayo-polynesian": ["id", "jv", "mg", "ms", "su", "tl"],
}
#: Places of a profile, and what is returned for text without letters.
PLACES, UNDETERMINED = 4096, "und"
_FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages}


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def profile(text: str | None) -> np.ndarray | None:
    """Unit vector of the letter pairs and triples of the whole text; None without letters.

    Case doesn't count, and anything between two words counts as one break.
    """
    counts = np.zeros(PLACES, np.int64)
    lowered, some, last = (text or "").lower(), False, np.zeros(2, np.uint32)
    for start in range(0, len(lowered), 1 << 20):  # bounds memory; n-grams run on across blocks
        codes = np.frombuffer(lowered[start:start + (1 << 20)].encode("utf-32-le"), "<u4")
        letter = _letters()[codes]
        some = some or bool(letter.any())
        codes = np.concatenate([last, np.where(letter, codes, 0)])
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        last = codes[-2:] if codes.size > 1 else last
        mixed = codes * np.uint32(0x9E3779B1)
        pairs = (mixed[:-1] ^ (codes[1:] * np.uint32(0x85EBCA77))) >> np.uint32(20)
        triples = ((mixed[:-2] ^ (codes[1:-1] * np.uint32(0xC2B2AE3D)))
                   * np.uint32(0x27D4EB2F) ^ (codes[2:] * np.uint32(0x165667B1))) >> np.uint32(20)
        counts += np.bincount(pairs, minlength=PLACES) + np.bincount(triples, minlength=PLACES)
    if not some:
        return None
    roots = np.sqrt(counts)
    return (roots / np.linalg.norm(roots)).astype(np.float32)


def fit_machine(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, steps: int = 200) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / positive.mean(), 0.5 / (1 - positive.mean())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (1 + 8 * cost)
    for step in range(steps):  # accelerated gradient descent
        miss = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - rate * (ahead - 2 * cost * (x.T @ (weight * sign * miss)) / len(x))
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


class Voters:
    """One-versus-one machines over some classes."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.classes = sorted(set(y.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        rows = [np.isin(y, [self.classes[a], self.classes[b]]) for a, b in self.pairs]
        self.weights = np.array([
            fit_machine(x[r], y[r] == self.classes[a]) for r, (a, _) in zip(rows, self.pairs, strict=True)
        ]).reshape(len(self.pairs), x.shape[1] + 1)

    def choose(self, x: np.ndarray) -> tuple[str, float]:
        """The class with most votes for one profile, each weighted by its certainty, and its share."""
        votes = np.zeros(len(self.classes))
        certain = 1 / (1 + np.exp(-3 * (self.weights[:, :-1] @ x + self.weights[:, -1])))
        for (a, b), p in zip(self.pairs, certain.tolist(), strict=True):
            votes[a] += p
            votes[b] += 1 - p
        best = int(votes.argmax())
        return self.classes[best], float(votes[best] / max(1, len(self.classes) - 1)) if self.pairs else 1.0


class LanguageModel:
    """Predicts one of the languages it was fitted to."""

    def __init__(self, profiles: np.ndarray, languages: Iterable[str]):
        languages = np.array(list(languages), object)
        families = np.array([_FAMILY.get(x, x) for x in languages], object)
        self.families = Voters(profiles, families)
        self.members = {f: Voters(profiles[families == f], languages[families == f])
                        for f in self.families.classes}

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of the whole text and a score from 0 to 1; ('und', 0) without letters."""
        x = profile(text)
        if x is None:
            return UNDETERMINED, 0.0
        family, likely = self.families.choose(x)
        language, share = self.members[family].choose(x)
        return language, likely * share


def fit_languages(labelled: DataFrame, per_language: int = 1000) -> LanguageModel | None:
    """A model fitted to about ``per_language`` random rows of each language of (text, lang).

    Only their profiles reach the driver. Rows with a null text or lang, or without letters, are
    left out; None is returned if none is left.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, per_language / n)))
    sample = labelled.filter(F.rand(17) < share[F.col("lang")])
    rows = add_columns(
        sample, "profile binary",
        lambda texts: ((None if (p := profile(t)) is None else p.astype(np.float16).tobytes(),) for t in texts),
        "text", drop=("text",),
    ).filter("profile is not null").collect()
    if not rows:
        return None
    x = np.array([np.frombuffer(r["profile"], np.float16) for r in rows], np.float32)
    return LanguageModel(x, [r["lang"] for r in rows])


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` with lang_pred and score, from the whole text alone.

    Text that is null or has no letter is 'und' with score 0, as is every text without a model.
    """

    def predict(texts: list[str | None]):
        return ((UNDETERMINED, 0.0) if model is None else model.predict(t) for t in texts)

    return add_columns(documents, "lang_pred string, score double", predict, "text")


def identify_languages(documents: DataFrame, per_language: int = 1000) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document, repeated rows too.

    The model learns from text and lang of the documents that aren't held out. A third of them is,
    chosen by doc_id (crc32 of its digits, modulo 3, is 1), so accuracy can be measured on them;
    a document without id isn't. Columns besides doc_id, text and lang are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = documents.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_languages(documents.filter(~F.col("held_out")), per_language)
    return predict_languages(documents.drop("lang"), model).drop("text")
