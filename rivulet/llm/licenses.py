"""Find short license notices, also misspelled or slightly reworded ones.

A notice with at most e edits, cut into e + 1 pieces, keeps at least one piece unchanged. So the pieces of all
notices are searched exactly, in one pass over the text, and only around a hit does the ``regex`` library
match the whole notice with its errors bounded, which gives the span and the number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import prepare, texts

#: Phrases whose exact places are counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices searched with errors: as many edits as an eighth of their letters. They are lower-case words.
NOTICES = {
    "all rights reserved": "reserved",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the apache license": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "licensed under cc by": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
}

# Words are runs of a-z, digits and all bytes above ASCII; everything else parts them.
_TO_WORDS = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256))
_PLACES = "array<struct<label: string, word: int>>"
_NEAR = "array<struct<label: string, word: int, text: string, edits: int, similarity: double>>"


class Notices:
    """The seeds of all notices in one automaton, and a bounded-error pattern for each notice."""

    def __init__(self, notices: dict[str, str]):
        import ahocorasick
        import regex

        self.seeds = ahocorasick.Automaton()
        self.patterns = []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, (words, label) in enumerate(notices.items()):
            edits = len(words) // 8
            self.patterns.append((label, words, edits, regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(words)}){{e<={edits}}}(?![^ ])")))
            edges = [len(words) * j // (edits + 1) for j in range(edits + 2)]
            for a, b in zip(edges, edges[1:], strict=False):
                seeds.setdefault(words[a:b], []).append((i, a))
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        if seeds:
            self.seeds.make_automaton()

    def near(self, line: str) -> list[dict]:
        """The notices in ``line`` (words between single spaces), the best match at each place."""
        if not self.patterns:
            return []
        found, done = [], [-1] * len(self.patterns)
        spots: dict[int, list[int]] = {}
        for end, (size, places) in self.seeds.iter(line):
            for i, offset in places:
                spots.setdefault(i, []).append(end + 1 - size - offset)
        for i, starts in spots.items():
            label, words, edits, pattern = self.patterns[i]
            for start in sorted(starts):
                if start + edits < done[i]:
                    continue
                # A notice ends where a word ends, so the search stops at the last such place that it can reach.
                stop = min(len(line), start + len(words) + edits)
                if stop < len(line):
                    stop = line.rfind(" ", max(0, start), stop + 1)
                match = pattern.search(line, max(0, done[i], start - edits), stop) if stop >= 0 else None
                if match:
                    wrong = sum(match.fuzzy_counts)
                    found.append({"label": label, "word": line.count(" ", 0, match.start()), "text": match[0], "edits": wrong, "similarity": 1 - wrong / len(words)})
                    done[i] = match.end()
        return sorted(found, key=lambda x: (x["word"], x["label"]))


def places(line: bytes, phrases: dict[str, str]) -> list[dict]:
    """Every place in ``line`` (words between single spaces, and at both ends) where a phrase stands."""
    found = []
    for words, label in phrases.items():
        wanted = b" " + words.encode() + b" "
        at = line.find(wanted)
        while at >= 0:
            found.append({"label": label, "word": line.count(b" ", 0, at)})
            at = line.find(wanted, at + 1)
    return sorted(found, key=lambda x: (x["word"], x["label"]))


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words``, ``exact`` (places of ``phrases``) and ``near`` (places of ``notices`` with text,
    edits and similarity) for every row of ``docs``; words count from 0.

    Only ``doc_id`` and ``text`` are read, whole. A-Z count as a-z. A null or empty text has no words and no
    notices. Each row is judged alone, repeated ones too. An empty table gives an empty result.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Notices(notices)
        place = pa.struct([("label", pa.string()), ("word", pa.int32())])
        near = pa.struct([*place, ("text", pa.string()), ("edits", pa.int32()), ("similarity", pa.float64())])
        for batch in batches:
            count, exact, close = [], [], []
            for text in batch["text"].to_pylist():
                words = text.translate(_TO_WORDS).split()
                line = b" ".join(words)
                count.append(len(words))
                exact.append(places(b" " + line + b" ", phrases))
                close.append(search.near(line.decode()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(count, pa.int64()), pa.array(exact, pa.list_(place)), pa.array(close, pa.list_(near))], names=["doc_id", "n_words", "exact", "near"])

    return texts(docs).mapInArrow(run, f"doc_id long, n_words long, exact {_PLACES}, near {_NEAR}")


def summary(found: DataFrame) -> DataFrame:
    """One row of counts and sorted, comma-joined labels per row of ``find_notices``; ``score`` is the best
    similarity, 1 where a phrase stands exactly and 0 where nothing was found."""
    exact, near = F.col("exact"), F.col("near")
    label = "label"
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["word"]).cast("long").alias("first_word"),
        F.array_max(exact["word"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(exact[label])), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(exact[label], near[label])), ",").alias("labels"),
        F.when(F.size(exact) > 0, 1.0).otherwise(F.coalesce(F.array_max(near["similarity"]), F.lit(0.0))).alias("score"),
    )
