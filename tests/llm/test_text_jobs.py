"""Jobs on texts against plain loops over small tables with nulls, ties, copies and odd white space."""

import os
import re
import struct
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from rivulet.llm import licenses, queries, suffix_dedup, toxicity, unigram_tokens
from rivulet.llm.mixing import plan_mix
from rivulet.llm.packing import TokenIds, best_fit, pack
from rivulet.llm.path_dedup import remove_repeated_words
from rivulet.llm.simhash_dedup import covering_masks, simhash_groups

SCHEMA = "doc_id long, text string, source string, spans string, text_hash string"
WORDS = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, a periodic text, shared passages, nulls and repeated rows."""
    rng = np.random.default_rng(3)
    vocab = ["".join(rng.choice(list("abcdeé"), rng.integers(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choice(vocab, 70))
    texts = [" ".join(rng.choice(vocab, n)) for n in rng.integers(1, 400, 40)]
    texts += texts[:5] + [t.replace("a", "e", 3) for t in texts[:8]]
    texts += [f"{t[:90]}\n{passage}  {t[90:300]}" for t in texts[10:22]]
    texts += ["ab " * 300, "", None, " \t\n", "x" * 5000, "one two", passage, passage.upper()]
    out = [(i * 3, t, f"s{i % 3}" if i % 7 else None, "other", None) for i, t in enumerate(texts)]
    return out + [out[4], (None, texts[2], "s1", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("crowded", [10_000, 1], ids=["sorted", "counted"])
def test_repeated_bytes_match_a_count_of_all_strings(docs, rows, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    size, count = 60, {}
    bodies = [(r[1] or "").encode() for r in rows]
    for b in bodies:
        for i in range(len(b) - size + 1):
            count[b[i : i + size]] = count.get(b[i : i + size], 0) + 1
    want = []
    for r, b in zip(rows, bodies, strict=True):
        gone = np.zeros(len(b), dtype=bool)
        for i in range(len(b) - size + 1):
            if count[b[i : i + size]] > 1:
                gone[i : i + size] = True
        want.append((str(r[0]), len(b), int(gone.sum()), np.frombuffer(b, np.uint8)[~gone].tobytes()))
    got = suffix_dedup.remove_repeated_bytes(docs, window=size, gram=20).collect()
    assert sorted((str(r.doc_id), r.n_bytes, sum(s["end"] - s["start"] for s in r.removed), bytes(r.kept)) for r in got) == sorted(want)


def test_suffix_order_and_neighbours():
    text = b"banana" * 9 + b"aaaaabbbb" + bytes(range(256)) + b"banana"
    order = suffix_dedup.suffix_order(text, len(text))
    assert [text[i:] for i in order] == sorted(text[i:] for i in range(len(text)))
    assert len(suffix_dedup.suffix_order(b"", 8)) == 0


def test_repeated_words_match_a_scan_in_order(docs, rows):
    size, seen, want = 8, set(), []
    for r in sorted({(r[0] if r[0] is not None else -1, r[1]) for r in rows}, key=lambda r: (r[0], r[1] or "")):
        words = WORDS.findall(r[1] or "")
        if r[0] < 0 and not words:
            want.append((r[0], 0, 0, ""))
            continue
        gone = set()
        for i in range(len(words) - size + 1):
            key = tuple(words[i : i + size])
            if key in seen:
                gone.update(range(i, i + size))
            seen.add(key)
        want.append((r[0], len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = remove_repeated_words(docs, window=size, gram=3).collect()
    assert len(got) == len(rows)
    assert {(-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in got} == set(want)
    text = {r[0]: WORDS.findall(r[1] or "") for r in rows}
    text[None] = WORDS.findall(rows[2][1])
    for r in got:
        for s in r.removed:
            source = text[s["source_doc"]][s["source_start"] : s["source_start"] + s["end"] - s["start"]]
            assert source == text[r.doc_id][s["start"] : s["end"]]


def test_simhash_groups_match_all_pairs(docs, rows):
    def code(text):
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = [code(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(codes):
            group[i] = min(group[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 2)
    least = [min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group]
    want = sorted((str(r[0]), f"{c:016x}", m) for r, c, m in zip(rows, codes, least, strict=True))
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()) == want


def test_covering_masks_miss_no_pair():
    masks = covering_masks(2)
    assert len(masks) == 7
    for a in range(64):
        for b in range(64):
            assert any(not m & (1 << a | 1 << b) for m in masks)


def test_mix_fills_sources_to_their_caps(docs, rows):
    got = plan_mix(docs).collect()
    total = sum(r.size for r in got)
    assert len(got) == len(rows) and total == sum(len(WORDS.findall(r[1] or "")) for r in rows)
    sources = {r.source: (r.source_size, r.target) for r in got}
    order = sorted((s for s in sources if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    open_, target, left = set(order), {}, float(total)
    while full := {s for s in open_ if 3 * sources[s][0] < left * weight[s] / sum(weight[x] for x in open_)}:
        target |= {s: 3.0 * sources[s][0] for s in full}
        open_ -= full
        left = total - sum(target.values())
    target |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
    for s in order:
        assert sources[s][1] == pytest.approx(target[s])
        assert abs(sum(r.taken for r in got if r.source == s) - target[s]) <= 1
    assert all(r.taken <= 3 * r.size for r in got)
    assert sorted(map(str, got)) == sorted(map(str, plan_mix(docs).collect()))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_equal_the_library(tokenizer, rows):
    from tokenizers import Tokenizer

    exact, ids = Tokenizer.from_file(tokenizer), TokenIds(tokenizer)
    odd = ["a  b", " a", "a ", "a \n b\n\n", "it's 12³ ½x_y", "\x1c a\x1f", "a\x85 b\xa0c", "x ꟏ 漢字 😀", "\n\n a", "", " ", "don't!?  \t", "a\n", "\r\n b c"]
    for text in odd + [r[1] or "" for r in rows]:
        want = exact.encode(text, add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids.of(text)) // 4}I", ids.of(text))) == want, repr(text)


def test_pack_places_every_token_once(docs, rows, tokenizer):
    ids, bins, pieces = TokenIds(tokenizer), {}, {}
    got = pack(docs, tokenizer, limit=50).collect()
    for r in got:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
    for places in bins.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [a for a, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 50
    assert len(bins) <= 1.05 * sum(r.length for r in got) / 50 + 1
    for doc, text, *_ in rows[:60]:
        body = ids.of(text or "") + struct.pack("<I", 2)
        at = 0
        for i, (piece, start, length, crc) in enumerate(sorted(set(pieces[doc]))):
            assert (piece, start, crc) == (i, at, zlib.crc32(body[4 * at : 4 * (at + length)])) and (length == 50 or i == 0)
            at += length
        assert at == len(body) // 4


def test_best_fit_keeps_every_limit():
    sizes = np.random.default_rng(0).integers(1, 60, 500)
    bins, offsets = best_fit(sizes, tokens=100, documents=4, attention=4000)
    for b in range(bins.max() + 1):
        own = sizes[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 4000 and offsets[bins == b].max() < 100
    with pytest.raises(ValueError):
        best_fit(np.array([101]), tokens=100)


@pytest.mark.parametrize("module", [queries, corpus_pipeline])
def test_sequences_are_packed_by_all_capacities(module, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "")
    monkeypatch.setattr(queries, "read_table", lambda *args: None)
    monkeypatch.setattr(module, "pack", lambda docs, tokenizer, **room: room)
    room = queries.packed_sequences(None, "") if module is queries else corpus_pipeline.pack_sequences(None, None, "")
    assert (room["limit"], room["documents"], room["attention"]) == (1024, 1024, 1024**2)


def test_notices_exact_and_misspelled(spark):
    texts = [
        "Licensed under CC-BY. All rights reserved; all  RIGHTS reserved",
        "Al rights reservd by us",  # misspelled on purpose
        "GNU General Public License",
        "cc bye, call rights reserved",
        None,
        "licensed under cc bylaws; all rights reservedness",
        "licensed under cc byy",  # misspelled on purpose
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.summary(licenses.find_notices(docs)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels, got[0].score) == (3, 2, 7, "cc-by,reserved", 1.0)
    assert (got[1].n_base, got[1].base_labels, got[1].labels, got[1].first_word) == (0, "", "reserved", None)
    assert 0.85 < got[1].score < 1
    assert got[2].labels == "gpl" and got[2].first_word == 1
    assert got[3].n_base == 0
    assert (got[4].n_words, got[4].score, got[4].labels) == (0, 0.0, "")
    assert (got[5].labels, got[6].labels) == ("", "cc-by")


def test_unigram_counts_match_a_search_of_all_cuts(docs, rows):
    scores = {"▁a": -2.0, "a": -3.0, "ab": -3.5, "b": -3.0, "▁": -4.0, "cde": -5.0, "c": -4.0, "▁one": -6.0, "e": -2.5}
    counter = unigram_tokens.Counter(scores)

    def best(word):
        if not word:
            return 0.0, 0
        size = len(word[-1].encode())
        cuts = [(best(word[:-1])[0] + size * counter.byte, best(word[:-1])[1] + size)]
        cuts += [(best(word[:i])[0] + scores[word[i:]], best(word[:i])[1] + 1) for i in range(len(word)) if word[i:] in scores]
        return max(cuts, key=lambda x: x[0])

    short = [w for r in rows[:10] for w in WORDS.findall(r[1])[:40]]
    counter.learn(set(short))
    for w in short:
        assert counter.known[w][1] == pytest.approx(best("▁" + w)[0])
    got = unigram_tokens.count_tokens(docs, scores).collect()
    assert len(got) == len(rows) and all((r.n_tokens == 0) == (r.n_words == 0) for r in got)


def test_toxicity_learns_misspelled_words(spark):
    """Made-up texts; the marked ones hold one of two invented stems with changing ends."""
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("aeioulmnrst"), 6))
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        words = [word() for _ in range(40)] + [f"zgrab{word()[:2]}" for _ in range(2 * toxic)]
        rows.append((i, " ".join(rng.permutation(words)), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    score = {r.doc_id: r.toxicity for r in toxicity.toxicity(docs, model).collect()}
    right = [(score[i] >= 0.5) == bool(t) for i, _, t in rows[300:]]
    assert np.mean(right) >= 0.9 and 0 <= score[1000] <= 1 and len(score) == 402
    assert toxicity.fit(docs, labels.where("toxic = 9")).bias < 0


def test_toxicity_trains_on_one_text_of_an_id(spark, monkeypatch):
    docs = spark.createDataFrame([(1, f"made up {i}") for i in range(300)] + [(1, None), (2, "other"), (3, "no label")], "doc_id long, text string")
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda bodies, toxic: seen.append((bodies, toxic.tolist())))
    toxicity.fit(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int"))
    assert seen == [([b"made up 99", b"other"], [1, 0])]


def test_empty_tables_give_empty_results(empty, tokenizer):
    for out in (
        suffix_dedup.remove_repeated_bytes(empty), remove_repeated_words(empty), simhash_groups(empty), plan_mix(empty),
        pack(empty, tokenizer), licenses.find_notices(empty), unigram_tokens.count_tokens(empty, {}),
    ):
        assert out.count() == 0
