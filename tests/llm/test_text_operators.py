"""Operators on documents: results against plain Python versions, and odd rows.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (
    bpe_codec,
    jaccard_join,
    language_id,
    phrase_fingerprint,
    quality_classifier,
    quality_rules,
    source_mix,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "a", "é b", "one two three " * 9, "x" * 50_000, "a b c\r\na b c\n", "# $ 漢字 🙂\x1c!"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, score int, node string"


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts and random ones, repeated rows, a null id, and extra columns named like working columns."""
    rng = random.Random(5)
    texts = ODD + [sentence(rng, rng.randint(1, 200)) for _ in range(120)]
    rows = [(k, text, [None, "en", "de"][k % 3], [None, "s1", "s2", "s3"][k % 4], 1, k, 0, "n") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], rows[3], (None, texts[30], None, None, 1, 1, 0, "n")], SCHEMA).cache()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(k, k % 2, 0) for k in range(0, 130)] + [(None, 1, 0), (5, None, 0), (7, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def plain_counts(text):
    text = text or ""
    words, windows, covered = WORD.findall(text), {}, set()
    for k in range(len(words) - 2):
        windows.setdefault(tuple(words[k : k + 3]), []).append(k)
    for found in windows.values():
        if len(found) > 1:
            covered |= {k + j for k in found for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_counts_match_plain_python():
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab \n\t#|é", k=rng.randint(0, 80))) for _ in range(2000)]
    found = quality_rules.text_counts(pa.array(texts, pa.string()))
    assert list(zip(*(found[name].tolist() for name in quality_rules.COUNTS), strict=True)) == list(map(plain_counts, texts))


def test_binomial_bound_is_exact():
    from math import comb

    for hits, trials, rate in ((0, 10, 0.2), (3, 50, 0.1), (9, 400, 0.03)):
        exact = sum(comb(trials, k) * rate**k * (1 - rate) ** (trials - k) for k in range(hits + 1))
        assert quality_rules.binomial_cdf(hits, trials, rate) == pytest.approx(exact)
    assert quality_rules.binomial_cdf(5, 10, 0.2) == 1.0


def test_cutoffs_reject_marked_texts_and_few_good_ones(spark):
    rng = random.Random(2)
    texts = [sentence(rng, 60) + (" ###" * 30 if k % 4 == 0 else "") for k in range(1200)]
    docs = spark.createDataFrame([(k, t, "xx") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 1200, 2)], "doc_id long, quality int")
    kept = {row.doc_id: row.kept for row in quality_rules.judge_documents(docs, labels).collect()}
    assert not any(kept[k] for k in range(0, 1200, 4))
    assert all(kept[k] for k in range(1200) if k % 4)


def test_good_texts_of_a_rarely_labelled_language_stay(spark):
    rng = random.Random(12)
    texts = [(sentence(rng, 60), "xx") for _ in range(800)] + [(sentence(rng, 60).replace(" ", " & "), "code") for _ in range(40)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(texts)], "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    assert quality_rules.judge_documents(docs, labels).where("NOT kept").count() == 0


def test_all_measures_together_keep_the_limit(spark):
    rows = [(k, "xx", False, *[float(k % 50 == m) for m in range(3)]) for k in range(5000)]  # each measure rejects 2 %
    measured = spark.createDataFrame(rows, "doc_id long, lang string, base_failed boolean, " + ", ".join(f"{m} double" for m in quality_rules.CUTOFFS))
    cutoffs = quality_rules.fit_cutoffs(measured, measured.selectExpr("doc_id", "1 AS quality"))
    kept = quality_rules.apply_cutoffs(measured, cutoffs).where("kept").count()
    assert 0.97 * len(rows) <= kept < len(rows)


def test_quality_rules_keep_columns_and_rows(docs, labels):
    judged = quality_rules.judge_documents(docs, labels)
    assert judged.count() == docs.count()
    kept = quality_rules.keep_good(docs, labels)
    assert kept.schema == docs.schema
    long = [row for row in docs.collect() if plain_counts(row.text)[0] >= 50 and plain_counts(row.text)[4] == 0]
    assert sorted(map(str, kept.collect())) == sorted(map(str, long))


def test_language_by_cross_parsing(spark):
    rng = random.Random(3)
    letters = {"aa": "abcdeé", "bb": "defghi", "cc": "uvwxya"}
    rows = [(k, sentence(rng, 80, letters[name]), name) for k in range(300) for name in [list(letters)[k % 3]]]
    rows += [(1000, None, "aa"), (1001, "12 !", "bb"), (1002, "", None), (1003, "漢字", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in language_id.identify_languages(docs).collect()}
    assert len(found) == len(rows)
    assert all(found[k].lang_pred == lang for k, _, lang in rows[:300])
    assert [found[k].lang_pred for k in (1000, 1001, 1002)] == ["und"] * 3
    assert found[1003].lang_pred in letters
    assert all(0 <= row.score <= 1 for row in found.values())


def test_automaton_accepts_exactly_the_substrings():
    rng = random.Random(4)
    text = np.array(rng.choices(range(3), k=60))
    following = language_id.suffix_automaton(text)
    places, owners, targets = language_id.pack(following, 3)
    inside = {tuple(text[a:b].tolist()) for a in range(60) for b in range(a + 1, 61)}
    for _ in range(2000):
        word, state = tuple(rng.choices(range(3), k=rng.randint(1, 7))), 0
        for symbol in word:
            after = following[state].get(symbol, -1) if state >= 0 else -1
            if state > 0:
                slot = places[state] + symbol
                assert (targets[slot] if owners[slot] == state else -1) == after
            state = after
        assert (state >= 0) == (word in inside)


def plain_phrases(text: str, sample: str) -> int:
    """Greedy longest phrases of a text that stand in the sample; a letter that it lacks counts twice."""
    count = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        count += 1 if text[at] in sample else 0 if text[at] == " " else language_id.MISSING_COST
        at += size if text[at] in sample else 1
    return count


def test_votes_match_a_plain_parse():
    rng = random.Random(21)
    samples = {name: sentence(rng, 300, letters) for name, letters in (("aa", "abcdefgh"), ("bb", "cdefghij"), ("cc", "abcdefgh"))}
    samples["dd"] = samples["aa"]  # ties go to the first
    model = language_id.fit(samples)
    texts = [sentence(rng, rng.randint(1, 30), "abcdefghijk") for _ in range(300)]
    texts = [text for text in texts if len(text) < language_id.PIECE]  # a text ends with a space
    found = language_id.predict(pa.array(texts), model)
    for text, name, score in zip(texts, found["lang_pred"], found["score"], strict=True):
        bits = {lang: plain_phrases(text + " ", sample) * np.log2(len(sample) + 2) for lang, sample in samples.items()}
        assert name == min(sorted(bits), key=bits.get)
        assert score == pytest.approx(1 / sum(2 ** (bits[name] - b) for b in bits.values()))


def test_languages_with_thousands_of_letters():
    rng = random.Random(22)
    letters = [chr(code) for code in range(0x4E00, 0x4E00 + 6000)]
    alphabets = letters[:3000], letters[3000:]
    model = language_id.fit({name: "".join(rng.choices(a, k=30_000)) for name, a in zip("ab", alphabets, strict=True)})
    texts = ["".join(rng.choices(alphabets[k % 2], k=20)) for k in range(400)]
    assert language_id.predict(pa.array(texts), model)["lang_pred"] == ["a", "b"] * 200


def test_many_languages_learn_from_the_full_sample():
    rng = random.Random(23)
    samples = {f"l{k:03}": sentence(rng, 1000, "".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 12))) for k in range(100)}
    model = language_id.fit(samples)
    assert model.bits == pytest.approx([np.log2(len(samples[name]) + 2) for name in model.languages])
    assert language_id.predict(pa.array([text[500:700] for text in samples.values()]), model)["lang_pred"] == model.languages


def test_samples_come_from_all_parts_of_a_text(spark):
    rows = [(1, "a" * 100_000 + "b" * 100_000 + "c" * 100_000, "xx")] * 3 + [(2, "", "xx"), (3, None, "xx"), (4, "d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs, F.lit(True))
    assert {letter for letter in "abcd" if model.symbols[ord(letter)] > 1} == set("abc")
    assert 2 ** model.bits[0] < language_id.TEXT_PARTS * (language_id.PART_CHARS + 1) + 2  # repeated rows count once


def test_quality_votes(spark):
    rng = random.Random(6)
    rows = [(k, sentence(rng, 50) if k % 3 else sentence(rng, 50).upper().replace(" ", "!! ")) for k in range(900)]
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(900)], "doc_id long, quality int")
    found = {row.doc_id: row for row in quality_classifier.score_quality(docs, labels).collect()}
    held = [k for k in range(900) if found[k].held_out]
    assert 200 < len(held) < 400
    assert all(found[k].predicted == int(k % 3 > 0) for k in held)
    assert found[5000].score == found[5001].score == pytest.approx(2 / 3, abs=0.05)


def test_votes_of_the_nearest_texts_match_a_plain_search():
    rng = random.Random(16)
    texts = [sentence(rng, 40, "abcdef" if k % 2 else "defghi") for k in range(120)]
    labels, rarity = np.arange(120) % 2, np.ones(quality_classifier.WORD_TERMS, np.float32)
    model = quality_classifier.fit(pa.array(texts), labels, 0.5, rarity)
    asked = [sentence(rng, 30, "cdefg") for _ in range(25)]
    found = quality_classifier.score(pa.array(asked), model)["score"]
    for text, score in zip(asked, found, strict=True):
        terms = quality_classifier.term_vectors(pa.array([text]), rarity)[0]
        latent = (terms - model.centre) @ model.axes
        cosines = [float(latent @ v / np.linalg.norm(latent) / np.linalg.norm(v)) for v in model.vectors]
        near = sorted(zip(cosines, labels, strict=True), reverse=True)[: quality_classifier.NEIGHBOURS]
        weights = [max(cosine, 0) ** quality_classifier.SHARPNESS for cosine, _ in near]
        assert score == pytest.approx(sum(w * label for w, (_, label) in zip(weights, near, strict=True)) / sum(weights), abs=1e-3)


def test_quality_by_vocabulary_alone(spark):
    rng = random.Random(13)
    words = [sentence(rng, 1, "abcdefghijklmnop") + rng.choice("qrstuv") * 2 for _ in range(600)]
    common, rare = words[:200], (words[200:400], words[400:])
    rows = [(k, " ".join(rng.choices(common, k=40) + rng.choices(rare[k % 2], k=20))) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = quality_classifier.score_quality(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS quality"))
    held = found.where("held_out").collect()
    assert sum(row.predicted == row.doc_id % 2 for row in held) > 0.97 * len(held)


def test_quality_without_labels(docs, labels):
    scored = quality_classifier.score_quality(docs, labels.limit(0))
    assert {row.score for row in scored.collect()} == {0.5}
    assert quality_classifier.keep_good(docs, labels).schema == docs.schema


def plain_groups(rows, rule):
    """Smallest id per component, with every pair compared."""
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        size = min(rule.words, len(words))
        sets.append({tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= rule.percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {}
    for (key, _), g in zip(rows, group, strict=True):
        first[g] = min(first.get(g, key), key)
    return {key: (len(s), first[g]) for (key, _), s, g in zip(rows, sets, group, strict=True)}


@pytest.mark.parametrize("rule", [jaccard_join.Similarity(3, 90), jaccard_join.Similarity(5, 80)])
def test_similar_groups_match_all_pairs(spark, rule):
    rng = random.Random(7)
    bases = [sentence(rng, n).split() for n in (4, 40, 90, 700)]
    texts = list(ODD)
    for _ in range(220):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, max(1, len(words) // 25))):
            words[rng.randrange(len(words))] = rng.choice(["new", "Word", "x"])
        texts.append(" ".join(words).title() if rng.random() < 0.1 else " ".join(words))
    rows = list(enumerate(texts))
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), rule).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == plain_groups(rows, rule)


def test_one_document_of_a_group_stays(docs):
    kept = jaccard_join.keep_one_per_group(docs, jaccard_join.Similarity())
    assert kept.schema == docs.schema
    ids = [row.doc_id for row in kept.collect()]
    assert 30 in ids and {0, 1, 2, 3} <= set(ids)
    assert len(ids) == len(set(ids)) and None not in ids


def test_of_repeated_rows_and_copies_without_id_one_stays(spark):
    rng = random.Random(11)
    one, two, three = (sentence(rng, 60) for _ in range(3))
    rows = [(4, one), (4, one), (None, one), (9, one), (None, two), (None, two), (4, three), (7, ""), (7, ""), (8, None)]
    kept = jaccard_join.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"), jaccard_join.Similarity())
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(4, one), (None, two), (4, three), (7, ""), (8, None)]))


def test_bitmaps_never_overstate_a_difference():
    rng = np.random.default_rng(8)
    for size in (10, 600, 3000):
        a, b = (np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64)) for _ in range(2))
        b = np.union1d(b, a[: size // 2])
        apart = len(np.setxor1d(a, b))
        maps = [jaccard_join.parity_bitmap(x, bits) for x, bits in ((a, 1024), (b, 4096))]
        assert jaccard_join.bitmaps_apart(*maps) <= apart


def test_mix_follows_targets(docs):
    sizes = {row.doc_id: row for row in source_mix.mixed_sizes(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()}
    total = sum(row["size"] for row in sizes.values())
    assert all(row["size"] == plain_counts(text)[0] for k, text in enumerate(ODD) for row in [sizes[k]])
    targets = {k % 4: row for k, row in sizes.items()}
    assert sum(row.target for row in targets.values()) == pytest.approx(total)
    assert all(row.taken <= 3 * row["size"] and row.target <= 3 * row.source_size + 1e-6 for row in sizes.values())
    for group, row in targets.items():
        taken = sum(x.taken for k, x in sizes.items() if k % 4 == group)
        assert taken == pytest.approx(row.target, rel=0.15)


def test_targets_share_what_caps_cut_off(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, size long")
    found = {row.source: row.target for row in source_mix.source_targets(sized).collect()}
    assert found["a"] == 30  # three times its size
    assert found[None] == 270
    assert found["b"] == pytest.approx(2 * found["c"])
    assert sum(found.values()) == pytest.approx(2100)


def test_copies_match_a_plain_draw(spark):
    rng = random.Random(15)
    rows = [(k, " ".join("w" * rng.randint(1, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for k in range(500)]
    sizes = {key: len(text.split()) for key, text, _ in rows}
    members = {name: [key for key, _, source in rows if source == name] for name in ("a", "b", "c", None)}
    held = {name: sum(sizes[key] for key in keys) for name, keys in members.items()}
    weights, targets, left = dict(zip(members, (5, 2, 1, 5), strict=True)), {}, sum(held.values())
    while over := [n for n in weights if left * weights[n] / sum(weights.values()) > 3 * held[n]]:
        for name in over:
            targets[name] = 3 * held[name]
            del weights[name]
        left = sum(held.values()) - sum(targets.values())
    targets |= {name: left * weight / sum(weights.values()) for name, weight in weights.items()}

    def drawn(key, seed, fraction):
        first = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        return (xxhash.xxh64_intdigest(struct.pack("<i", seed), first) >> 11) / 2**53 < fraction

    taken = {}
    for name, keys in members.items():
        whole, fraction = divmod(targets[name] / held[name], 1)
        draws = [{key: sizes[key] * int(whole + drawn(key, seed, fraction)) for key in keys} for seed in range(source_mix.SEEDS)]
        taken |= min(draws, key=lambda draw: abs(sum(draw.values()) - targets[name]))
    found = source_mix.mixed_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {row.doc_id: row.taken for row in found} == taken
    assert {row.source_size for row in found} == set(held.values())


def test_columns_named_like_set_aside_ones(spark):
    rows = [(k, "some words here", "s", k, -k) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, extra_column_3 long, Extra_Column_0 long")
    mixed = source_mix.mix(docs)
    assert mixed.schema == docs.schema
    assert sorted(map(tuple, mixed.collect())) == rows


def test_mix_repeats_whole_rows(docs):
    mixed = source_mix.mix(docs)
    assert mixed.schema == docs.schema
    assert set(map(str, mixed.collect())) <= set(map(str, docs.collect()))
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mix.mix(docs).collect()))


def test_tokens_match_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(9)
    texts = ODD + ["aaaaaaa", "''s I'll've", "<|endoftext|>", "x<|endoftext|><|endoftext|> y"]
    texts += ["".join(rng.choices("ab's'tre'll \n\t'd e1²é漢🙂　\x85.,!", k=rng.randint(1, 40))) for _ in range(3000)]
    vocabulary = bpe_codec.load_vocabulary(bpe_codec.read_description(path))
    found = [ids.tolist() for ids in bpe_codec.encode(pa.array(texts, pa.string()), vocabulary)]
    assert found == [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [bpe_codec.decode(ids, vocabulary) for ids in found] == [t or "" for t in texts]

    frame = spark.createDataFrame(list(enumerate(texts[:300])), "doc_id long, text string")
    rows = {row.doc_id: row for row in bpe_codec.encode_and_decode(frame, path).collect()}
    for k, ids in enumerate(found[:300]):
        assert rows[k].n_tokens == len(ids)
        assert rows[k].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[k].decoded_sha256 == hashlib.sha256((texts[k] or "").encode()).hexdigest()


def test_phrases_are_the_shortest_new_strings():
    rng = random.Random(10)
    for text in ["", "a", "aaaaaaaaaa", *("".join(rng.choices("ab", k=rng.randint(1, 200))) for _ in range(200))]:
        known, cuts, at = set(), [0], 0
        while at < len(text):
            end = at + 1
            while text[at:end] in known and end < len(text):
                end += 1
            known.add(text[at:end])
            cuts.append(end)
            at = end
        assert phrase_fingerprint.parse_phrases(text) == cuts
        half = [cut for cut in cuts if cut <= len(text) // 2]
        assert phrase_fingerprint.parse_phrases(text, half) == cuts


def test_likeness_is_near_the_share_of_common_phrases():
    rng = random.Random(14)
    for changed in (0, 5, 50, 400):
        words = sentence(rng, 900).split()
        other = list(words)
        for k in rng.sample(range(900), changed):
            other[k] = sentence(rng, 1, "xyz")
        texts = " ".join(words), " ".join(other)
        cuts = [phrase_fingerprint.parse_phrases(text) for text in texts]
        a, b = ({text[i:j] for i, j in zip(c, c[1:], strict=False)} for text, c in zip(texts, cuts, strict=True))
        prints = [phrase_fingerprint.fingerprint(text, c) for text, c in zip(texts, cuts, strict=True)]
        assert phrase_fingerprint.likeness(*prints) == pytest.approx(len(a & b) / len(a | b), abs=0.17)


def test_fingerprints_beside_the_next_document(docs):
    clean = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows = sorted((row.doc_id, row.text or "") for row in clean.collect())
    found = {row.doc_id: row for row in phrase_fingerprint.fingerprint_documents(clean).collect()}
    assert len(found) == len(rows)
    for (key, text), (_, following) in zip(rows, [*rows[1:], rows[0]], strict=True):
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert found[key].n_chars == len(text)
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[key].near_edited <= 1 and 0 <= found[key].near_next <= 1
    assert phrase_fingerprint.fingerprint_documents(docs).count() == docs.count()


def test_empty_tables(docs, labels):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        quality_rules.judge_documents(none, labels),
        quality_rules.keep_good(none, labels.limit(0)),
        language_id.identify_languages(none),
        quality_classifier.score_quality(none, labels),
        jaccard_join.similar_groups(none, jaccard_join.Similarity()),
        source_mix.mixed_sizes(none),
        source_mix.mix(none),
        bpe_codec.encode_and_decode(none, path),
        phrase_fingerprint.fingerprint_documents(none),
    ):
        assert result.count() == 0
