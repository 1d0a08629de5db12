"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of its text.
A document is cut into the longest phrases that the automaton knows; text in the same
language needs fewer phrases, as its word parts and word sequences have been seen. The
language with the fewest phrases per symbol wins.

Texts are parsed as symbols: lower-cased letters, with runs of anything else in ASCII as
one separator. UTF-8 bytes stand for letters beyond ASCII, upper and lower case folded
together for the accented Latin ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from membermart.llm.tables import read_table, scanned

#: Bounds of the training sample, for each language.
SAMPLE_DOCUMENTS = 96
SAMPLE_CHARS_EACH = 1000
SAMPLE_SYMBOLS = 48_000
UNDETERMINED = "und"

SEPARATOR = 32
FOLDED = bytes(b + 32 if 65 <= b <= 90 or 0x80 <= b < 0xA0 else b if 97 <= b <= 122 or b >= 0xA0 else SEPARATOR
               for b in range(256))
LANE = 1024
COUNT_SHIFT = 28
#: After so many places in vain, states are no longer put into the fullest part of a parse table.
CROWDED = 32


def symbols(text: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of documents lying back to back, and where each document's begin."""
    s = np.frombuffer(text.translate(FOLDED), dtype=np.uint8)
    if not len(s):
        return s, np.zeros(len(offsets), np.int64)
    keep = s != SEPARATOR
    keep[1:] |= keep[:-1]  # the first separator of a run stays
    starts = offsets[:-1][offsets[:-1] < len(s)]
    keep[starts] = s[starts] != SEPARATOR
    kept = np.flatnonzero(keep)
    return s[kept], np.searchsorted(kept, offsets)


def suffix_automaton(sample: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths from state 0 are the substrings of ``sample``."""
    step, link, longest, last = [{}], [-1], [0], 0
    for c in sample.tolist():
        state = len(step)
        step.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = state
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if longest[q] == longest[p] + 1:
                link[state] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    return step


@dataclass
class ParseTable:
    """The transitions of a suffix automaton, those of all states overlaid in one array.

    State ``q`` has a transition by letter ``c`` if the upper half of ``slots[base[q] + c]``
    is ``q``; the lower half is the next state. Where it has none, a phrase ends, and
    ``fresh[c]`` holds the state after a new phrase's first letter. Values above COUNT_SHIFT count
    phrases: a letter that the sample lacks is one by itself.
    """

    base: np.ndarray
    slots: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, steps: list[dict[int, int]], width: int) -> ParseTable:
        """Overlay the states, those with most transitions first; single ones fill the gaps."""
        size = (sum(map(len, steps)) + width) * 2
        base, slots = np.zeros(len(steps), np.int32), np.full(size, -1, np.int64)
        free, start = bytearray(b"\1") * size, width
        by_size = sorted(range(len(steps)), key=lambda q: -len(steps[q]))
        for q in by_size:
            if len(row := steps[q]) < 2:
                break
            lead, *others = row
            at, tries = free.index(1, start), 0
            while any(not free[at - lead + c] for c in others):
                at, tries = free.index(1, at + 1), tries + 1
            if tries > CROWDED:
                start += (at - start) // 2
            base[q] = at - lead
            for c, state in row.items():
                free[at - lead + c], slots[at - lead + c] = 0, q << 32 | state
        single = [(q, *next(iter(steps[q].items()))) for q in by_size if len(steps[q]) == 1]
        if single:
            q, letter, state = np.array(single).T
            at = np.flatnonzero(np.frombuffer(free, np.uint8)[width:])[:len(q)] + width
            base[q], slots[at] = at - letter, q << 32 | state
        fresh = np.full(width, 1 << COUNT_SHIFT, np.int64)
        fresh[list(steps[0])] = list(steps[0].values())
        used = int(np.flatnonzero(slots >= 0).max(initial=0)) + width + 1
        return cls(base, slots[:used].copy(), fresh)


@dataclass
class LanguageModel:
    """One parse table per language over a shared alphabet."""

    letters: np.ndarray
    tables: dict[str, ParseTable]

    def phrases(self, lang: str, s: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Phrases that each document needs; every LANE symbols a new phrase starts."""
        table = self.tables[lang]
        counts = np.diff(first)
        lanes = -(-counts // LANE)
        doc = np.repeat(np.arange(len(counts)), lanes)
        start = first[:-1][doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * LANE
        length = np.minimum(first[1:][doc] - start, LANE)
        order = np.argsort(-length, kind="stable")
        doc, start, length = doc[order], start[order], length[order]
        s = self.letters[s]
        state, total = np.zeros(len(doc), np.int32), np.zeros(len(doc), np.int64)
        active = np.searchsorted(-length, -np.arange(LANE), side="left")  # lanes longer than t
        for t in range(int(length[0]) if len(length) else 0):
            n = active[t]
            letter, here = s[start[:n] + t], state[:n]
            slot = table.slots[table.base[here] + letter]
            found = np.where(slot >> 32 == here, slot & 0xFFFFFFFF, table.fresh[letter] + ((here > 0).astype(np.int64) << COUNT_SHIFT))
            total[:n] += found >> COUNT_SHIFT
            state[:n] = found & ((1 << COUNT_SHIFT) - 1)
        return np.bincount(doc, weights=total + (state > 0), minlength=len(counts))


def build_model(samples: dict[str, bytes]) -> LanguageModel:
    """Parse tables from sample text per language."""
    parts = {lang: symbols(text, np.array([0, len(text)]))[0][:SAMPLE_SYMBOLS]
             for lang, text in sorted(samples.items())}
    seen = np.unique(np.concatenate([*parts.values(), np.zeros(0, np.uint8)]))
    letters = np.full(256, len(seen), np.int32)
    letters[seen] = np.arange(len(seen))
    tables = {lang: ParseTable.of(suffix_automaton(letters[sample]), len(seen) + 1) for lang, sample in parts.items()}
    return LanguageModel(letters, tables)


def sample_texts(docs: DataFrame) -> dict[str, bytes]:
    """A bounded sample of labelled text for each language, chosen by a hash of the rows.

    Takes up to SAMPLE_DOCUMENTS documents per language and SAMPLE_CHARS_EACH characters of
    each. Rows without text or label are left out, and copies of a text count once.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null and text != ''")
    texts = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n"))
    counts = {r["lang"]: r["n"] for r in texts.collect()}
    if not counts:
        return {}
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 4.0 * SAMPLE_DOCUMENTS / n)])
    some = labelled.select("lang", order.alias("at"), F.substring("text", 1, SAMPLE_CHARS_EACH).alias("text"))
    some = some.where(F.col("at") < share[F.col("lang")]).distinct()  # about four times the documents needed
    best = Window.partitionBy("lang").orderBy("at", "text")
    rows = some.withColumn("n", F.row_number().over(best)).where(F.col("n") <= SAMPLE_DOCUMENTS).collect()
    samples: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: r["n"]):
        samples.setdefault(r["lang"], []).append(r["text"])
    return {lang: "\n".join(texts).encode() for lang, texts in samples.items()}


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score.

    ``score`` is the share of phrases saved against the next best language. Texts that are
    null or have no letter, and all texts if the model knows no language, are 'und' with
    score 0. Ties go to the language whose name sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan():
        names = [*sorted(model_langs), UNDETERMINED]

        def one(ids, text, offsets):
            s, first = symbols(text, offsets)
            counts = np.array([shared.value.phrases(lang, s, first) for lang in names[:-1]]).reshape(-1, len(ids))
            letter = np.concatenate([[0], np.cumsum((s >= 97) & (s <= 122))])
            ascii_letters = letter[first[1:]] - letter[first[:-1]]
            known = ascii_letters > 0
            for d in np.flatnonzero(~known & (np.diff(offsets) > 0)).tolist():
                known[d] = any(map(str.isalpha, text[offsets[d]:offsets[d + 1]].decode("utf-8", "replace")))
            if not len(counts):
                known[:] = False
                counts = np.ones((1, len(ids)))
            ranked = np.sort(counts, axis=0)
            second = ranked[1] if len(ranked) > 1 else np.full(len(ids), np.inf)
            saved = np.where(known, 1 - ranked[0] / np.maximum(second, 1), 0.0)
            best = np.where(known, np.argmin(counts, axis=0), len(names) - 1)
            return {"lang_pred": pa.array([names[i] for i in best.tolist()], pa.string()),
                    "score": pa.array(saved)}
        return one

    model_langs = list(model.tables)
    found = scanned(F.col(text_col), scan, "lang_pred string, score double")
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out, then predict all of them."""
    model = build_model(sample_texts(docs.where(~held_out())))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return document_languages(read_table(spark, source_dir, "documents"))
