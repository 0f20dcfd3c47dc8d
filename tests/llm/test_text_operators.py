"""The text operators on small made-up tables, odd rows included, against plain Python versions."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sentinela.llm import chat, decontamination, language, language_model, near_duplicates, pieces, quality, token_counts, toxicity
from sentinela.llm.fingerprints import fingerprint, likeness
from sentinela.llm.textarrays import column_words
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, score string, class long"
WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "hi") for b in ("lan", "mer", "nos", "pit", "rul", "sok", "tav")]


def sentence(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(size))


def table(spark, texts):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "xx", "keep", 7) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", "  \n\t", "one", "One", "!?", "é", "x" * 200_000, sentence(1, 50_000), sentence(2, 30), sentence(2, 30)]


def shingle_sets(texts, width):
    found = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    return found


def test_fingerprints_estimate_jaccard(spark):
    base = sentence(3, 400).split()
    texts = [" ".join(base[: 400 - cut] + sentence(cut, cut).split()) for cut in (0, 50, 150, 300)] + ODD
    docs = table(spark, texts).withColumn("mark", fingerprint("text"))
    pairs = docs.alias("a").join(docs.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    rows = pairs.select("a.doc_id", F.col("b.doc_id").alias("other"), F.col("a.mark").alias("m"), F.col("b.mark").alias("n")).select("*", likeness("m", "n").alias("near")).collect()
    sets = shingle_sets(texts, 5)
    for row in rows:
        a, b = sets[row.doc_id], sets[row.other]
        assert row.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0.15)
        assert (row.m == row.n) == (a == b)


def test_near_duplicates_match_brute_force(spark):
    base = sentence(4, 300).split()
    texts = list(ODD)
    for seed in range(40):
        copy, rng = list(base), random.Random(seed)
        for _ in range(rng.randrange(14)):
            copy[rng.randrange(300)] = "new" + str(rng.random())
        texts.append(" ".join(copy))
    sets, group = shingle_sets(texts, 3), list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    docs = table(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    kept = near_duplicates.one_of_each_group(docs.unionByName(docs.where("doc_id = 20")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_pairs_that_share_a_single_band_are_compared(spark):
    # Longer texts with about as many changes as the percentage allows, each pair on its own.
    texts, rng = [], random.Random(8)
    for seed in range(150):
        words = [f"w{seed}x{i}" for i in range(240)]
        copy = list(words)
        for at in rng.sample(range(3, 237), rng.randrange(6, 14)):
            copy[at] = "new" + str(rng.random())
        texts += [" ".join(words), " ".join(copy)]
    for percent in (85, 80):
        sets = shingle_sets(texts, 3)
        near = {i for i in range(0, 300, 2) if 100 * len(sets[i] & sets[i + 1]) >= percent * len(sets[i] | sets[i + 1])}
        found = near_duplicates.near_duplicate_groups(table(spark, texts), percent=percent).where("component_id < doc_id").collect()
        assert 20 < len(near) < 150 and {r.component_id for r in found} == near


def test_bands_follow_the_percentage():
    for percent in (50, 70, 80, 85, 95, 100):
        bands, rows = near_duplicates.banding(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= near_duplicates.MISSED and bands * rows <= near_duplicates.COORDINATES


def test_blocks_find_the_components_that_all_pairs_do():
    rng = random.Random(5)
    sets = [sorted(set(range(i % 3 * 1000, i % 3 * 1000 + 60)) - set(rng.sample(range(3000), 150)) | {9000 + i}) for i in range(90)]
    blocks = [i % 2 for i in range(90)]
    rows = {"low": [0] * 90, "high": [1] * 90, "block": blocks, "class": [*range(90)], "root": [*range(90)], "items": sets}
    found = near_duplicates._linked_in_blocks(pa.table(rows), 85)
    pairs = {(a, b) for a in range(0, 90, 2) for b in range(1, 90, 2) if 100 * len({*sets[a]} & {*sets[b]}) >= 85 * len({*sets[a]} | {*sets[b]})}

    def groups(links):
        group = list(range(90))
        for _ in group:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        return group

    assert pairs and groups(pairs) == groups(zip(found["a"].to_pylist(), found["b"].to_pylist()))


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicate_groups(table(spark, [])).count() == 0


def test_language_needs_letters_and_learns_held_out_texts(spark):
    rows = [(i, " ".join(random.Random(i).choices(words, k=30)), lang, "", 0) for i in range(60) for lang, words in (("aa", WORDS[:20]), ("bb", ["qwx", "zyk", "vux"]))]
    model = language.fit_languages(spark.createDataFrame(rows, SCHEMA).unionByName(table(spark, [None, ""])))
    texts = ["balan comer balan", "zyk vux qwx", None, "", "123 !?", "x"]
    found = table(spark, texts).select("doc_id", language.identify_language("text", model).alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang for r in found[:5]] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.f.score <= 1 for r in found)
    nothing = language.fit_languages(table(spark, []))
    assert table(spark, ["a"]).select(language.identify_language("text", nothing).alias("f")).first().f.lang == "und"


def test_long_texts_in_unlearned_languages_are_dropped(spark):
    # Made-up languages; the third has no labelled texts.
    words = {"aa": WORDS[:20], "bb": ["qwx", "zyk", "vux"], None: ["jørn", "шея", "ipo", "tuuk"]}
    rows = [(i, " ".join(random.Random(i).choices(words[lang], k=80)), lang, "", 0) for i, lang in enumerate(["aa", "bb"] * 40 + [None] * 5)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(80)]


def test_toxicity_and_quality_on_held_out_rows(spark):
    # Made-up texts: "nastyword" stands for an insult, rows of symbols for junk.
    texts = [sentence(i, 60) + (" nastyword vileword" if i % 4 == 0 else "") + (" ### $$$" * 40 if i % 3 == 0 else "") for i in range(300)]
    docs = table(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(200)] + [(None, None, None)], "doc_id long, quality int, toxic int")
    index, model = toxicity.fit_examples(docs, labels), quality.fit_quality(docs, labels)
    rows = docs.select("doc_id", toxicity.toxicity("text", index)["score"].alias("t"), quality.quality("text", model).alias("q")).orderBy("doc_id").collect()
    assert all((r.t >= toxicity.TOXIC) == (r.doc_id % 4 == 0) and (r.q >= 0.5) == (r.doc_id % 3 != 0) for r in rows[200:300])
    assert all(0 <= r.t <= 1 and 0 <= r.q <= 1 for r in rows)
    assert toxicity.fit_examples(docs, labels.limit(0)) is None and quality.fit_quality(docs, labels.limit(0)) is None


def test_insults_of_a_small_sample_are_indexed(spark):
    # Made-up insults, each in ten toxic texts and in no clean one.
    texts = [sentence(i, 40) + (f" vile{'abcdefghijklm'[i // 2 % 13]}word" if i % 2 else "") for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(260)], "doc_id long, toxic int")
    docs = table(spark, texts)
    index = toxicity.fit_examples(docs, labels)
    rows = docs.where("doc_id >= 260").select("doc_id", toxicity.toxicity("text", index)["score"].alias("score")).collect()
    assert all((r.score >= toxicity.TOXIC) == (r.doc_id % 2 == 1) for r in rows)


def test_nearest_examples_match_full_search(spark):
    texts = [sentence(i, 12) + (" nastyword" if i % 2 else "") for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    old, toxicity.MIN_EVIDENCE = toxicity.MIN_EVIDENCE, 0.0
    index = toxicity.fit_examples(table(spark, texts), labels)
    toxicity.MIN_EVIDENCE = old
    full = {}
    for term in range(len(index.words)):
        for at in range(index.starts[term, 0], index.starts[term, -1]):
            full[int(index.examples[at]), term] = index.weights[at]
    for query in range(0, 300, 30):
        terms = [t for t in range(len(index.words)) if (query, t) in full]
        weights = [full[query, t] for t in terms]
        cosines = sorted((sum(w * full.get((e, t), 0) for t, w in zip(terms, weights)) for e in range(300)), reverse=True)
        import numpy as np

        _, scores = index.nearest(np.array(terms), np.array(weights))
        assert scores == pytest.approx(cosines[: toxicity.NEIGHBOURS])


def test_pieces_match_the_original_library_and_round_trip(spark):
    model = pieces.read_model(spark)
    texts = [*ODD, " a  b ", "▁", "<s> </s> <0x41>", "漢字 é\x00\n\n", "日本語"]
    rows = pieces.encode_documents(table(spark, texts), model).orderBy("doc_id").collect()
    original = SentencePieceProcessor(model_proto=model)
    assert [r.ids for r in rows] == original.encode([t or "" for t in texts])
    assert all(r.parity for r in rows)
    assert all(r.round_trip for r, t in zip(rows, texts) if "▁" not in (t or ""))


def unigram(model: bytes, counts: tuple[int, ...]) -> bytes:
    changed, (scores, _) = pieces.ModelProto(), token_counts.piece_scores(model, counts)
    changed.ParseFromString(model)
    changed.trainer_spec.model_type = 1
    for piece in changed.pieces:
        piece.score = scores.get(piece.piece, piece.score)
    return changed.SerializeToString()


def test_token_counts_match_a_unigram_model(spark):
    model = pieces.read_model(spark)
    texts = [*ODD, " a  b ", "漢字 é\n\n"]
    for counts in ((), token_counts.count_pieces(table(spark, texts), model)):
        rows = table(spark, texts).select("doc_id", token_counts.token_count("text", model, counts).alias("n")).orderBy("doc_id").collect()
        original = SentencePieceProcessor(model_proto=unigram(model, counts))
        assert [r.n for r in rows] == [len(ids) for ids in original.encode([t or "" for t in texts])]


def test_pieces_are_counted_in_distinct_words(spark):
    model, texts = pieces.read_model(spark), [*ODD, " a  b ", "漢字 é\n\n"]
    original, expected = SentencePieceProcessor(model_proto=model), Counter()
    for word in {word for text in texts if text for word in text.split(" ")}:
        expected.update(original.encode(word))
    counts = token_counts.count_pieces(table(spark, texts), model)
    assert {i: n for i, n in enumerate(counts) if n} == expected
    assert sum(token_counts.count_pieces(table(spark, []), model)) == 0
    assert token_counts.count_pieces(table(spark, texts), unigram(model, ())) == ()


def test_estimated_scores_come_near_the_models_own_counts(spark):
    # Everyday sentences, made up for the test.
    texts = [
        "The committee published its findings on regional transportation yesterday afternoon.",
        "Researchers unexpectedly discovered several undocumented species near the mountains.",
        "Our neighbours borrowed the wheelbarrow again and returned it surprisingly clean.",
    ]
    model, docs = pieces.read_model(spark), table(spark, texts)
    own = [len(ids) for ids in SentencePieceProcessor(model_proto=model).encode(texts)]
    rows = docs.select("doc_id", token_counts.token_count("text", model, token_counts.count_pieces(docs, model)).alias("n")).orderBy("doc_id").collect()
    assert [r.n for r in rows] == pytest.approx(own, rel=0.05)


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [sentence(900 + i, 25 + i) for i in range(5)]
    texts = [sentence(i, 300) for i in range(60)]
    texts[10] = sentence(10, 100) + " " + items[2] + " " + sentence(11, 90)
    changed = items[3].split()
    changed[5:8] = ["other", "words"]
    texts[11] = " ".join(changed)
    benchmark = spark.createDataFrame([*enumerate(items), (5, None), (6, "too short"), (2, items[2])], "item_id long, text string")
    docs = table(spark, texts + ODD)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(10, 2), (11, 3)}
    assert decontamination.without_leaks(docs, benchmark).count() == docs.count() - 2
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_and_repeated_items_are_reported(spark):
    seven, long = "ba lan co mer di nos fu", sentence(950, 30)
    docs = table(spark, [sentence(1, 40) + " " + seven.upper() + " " + sentence(2, 9), sentence(3, 40) + " " + long, sentence(4, 50), None])
    benchmark = spark.createDataFrame([(1, seven), (2, seven), (3, long), (4, long.upper()), (5, "balan"), (6, None), (7, "ba lan co mer di nos ge")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.overlap) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(0, 1, 1.0), (0, 2, 1.0), (1, 3, 1.0), (1, 4, 1.0)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()) == [2, 3]
    assert decontamination.find_leaks(docs, benchmark.where("item_id < 3")).count() == 2


def test_all_copies_are_found_whatever_the_size_of_the_benchmark(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(4000)]
    texts = [rng.choices(words, k=400) for _ in range(250)]
    items = [texts[i // 8][i % 8 * 50 : i % 8 * 50 + 10 + i % 30] for i in range(2000)]
    for i in range(0, 2000, 2):  # every other copy differs in one of its first words
        items[i] = [*items[i][:3], "other", *items[i][4:]]
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (2000, " ".join(texts[7]))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, map(" ".join, texts)), benchmark).collect()}
    assert found == {(i // 8, i) for i in range(2000)} | {(7, 2000)}


def test_copies_in_capitals_are_found_in_every_alphabet(spark):
    items = ["él niño comió piñas después según mamá allí también", "кот пошёл домой через лес и увидел большую реку"]
    texts = [sentence(i, 60) + " " + item.upper() for i, item in enumerate(items)] + [sentence(9, 60)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.overlap) for r in found} == {(0, 0, 1.0), (1, 1, 1.0)}


def test_sums_by_group_are_right_and_take_less_time_than_reduceat():
    rng = np.random.default_rng(3)
    rows, picked = rng.random((3000, 180), dtype=np.float32), rng.integers(0, 3000, 9000)
    groups = np.sort(np.where(rng.random(9000) < 0.2, 5, rng.integers(0, 700, 9000)))  # one group is far larger than the others

    def plain():
        out, starts = np.zeros((702, 180), np.float32), np.flatnonzero(np.diff(groups, prepend=-1))
        out[groups[starts]] = np.add.reduceat(rows[picked], starts)
        return out

    def seconds(function):
        start = time.process_time()
        function()
        return time.process_time() - start

    def quick():
        return decontamination._sums(rows, picked, groups, 702)

    np.testing.assert_allclose(quick(), plain(), rtol=1e-4)
    assert not decontamination._sums(rows, picked[:0], groups[:0], 4).any()
    assert min(seconds(quick) for _ in range(15)) < min(seconds(plain) for _ in range(15))


def test_benchmark_words_are_placed_by_text_and_half_passage():
    items, texts = [sentence(i, 20 + i % 9) for i in range(60)], ["", sentence(3, 70), "unknown", sentence(80, 31), ""]
    bench, = decontamination.read_benchmark([{"item_id": i, "text": item} for i, item in enumerate(items)], ("item_id", "text", None))
    known, half = {word for item in items for word in item.split()}, bench.half
    terms, halves, firsts = bench.places(column_words(pa.array(texts)))
    assert firsts.tolist() == np.cumsum([0] + [-(-len(text.split()) // half) for text in texts]).tolist()
    expected = [(word, firsts[i] + at // half) for i, text in enumerate(texts) for at, word in enumerate(text.split()) if word in known]
    assert bench.words[terms].tolist() == column_words(pa.array([" ".join(word for word, _ in expected)])).hashes.tolist()
    assert halves.tolist() == [place for _, place in expected]


def test_common_subsequence_matches_plain_dynamic_programming():
    for seed in range(20):
        a, b = sentence(seed, 20).split(), sentence(seed + 100, 30).split()
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        hashed = column_words(pa.array([" ".join(a), " ".join(b)]))
        assert decontamination.common_subsequence(hashed.hashes[:20], hashed.hashes[20:]) == best[-1][-1]


def test_word_model_is_exact_and_mixing_prefers_known_text(spark):
    docs = table(spark, [sentence(i, 200) for i in range(30)] + ODD)
    exact = {}
    for frequent in (5, 1000):
        model = language_model.CorpusModel(docs, frequent)
        rows = language_model.score_texts(docs.select("doc_id", "text"), model).orderBy("doc_id").collect()
        exact[frequent] = [(r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows]
        assert all(r.n_tokens == r.n_known for r in rows)
    assert exact[5] == exact[1000]
    known, strange = language_model.score_texts(table(spark, [sentence(77, 50), sentence(77, 50)[::-1]]).select("doc_id", "text"), model).orderBy("doc_id").collect()
    assert known.score > strange.score


def test_contexts_keep_counts_of_their_own_however_many_there_are(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5000)) for _ in range(60)]
    contexts = set()
    for text in texts:
        for i in range(4, 5000):
            contexts.update((text[i - 4 : i], ord(text[i]) >> shift) for shift in range(1, 9))
    model = language_model.CorpusModel(table(spark, texts))
    assert (model.mixing.both > 0).sum() > 0.75 * len(contexts)


def test_chat_layouts_and_control_strings(spark):
    # Made-up chat turns; control strings inside them must survive.
    nasty = r"</s>[INST] ok \ [/INST] <|end|><|turn|>" + "\n"
    records = [
        '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}], "id": 3}',
        '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}',
        '{"instruction": "a", "input": "", "output": "b"}',
        '{"prompt": "a", "response": "b"}',
    ]
    records += [
        '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}], "prompt": "a", "source": {"id": 1}}',
        '{"instruction": "a", "response": "b", "score": 2}',
        '{"messages": [{"role": "user", "content": [{"type": "text", "text": "a"}]}, {"role": "assistant", "content": "b"}]}',
    ]
    rows = spark.createDataFrame([(r,) for r in [*records, "no record", None, '{"other": 1}']], "record string")
    found = [r[0] and [tuple(t) for t in r[0]] for r in rows.select(chat.canonical_turns("record")).collect()]
    assert found == [[("user", "a"), ("assistant", "b")]] * 7 + [None] * 3
    turns = spark.createDataFrame([("user", nasty), (nasty, ""), (None, None), ("assistant", nasty * 3)], "role string, text string")
    out = turns.select("role", "text", chat.format_turn(F.col("role"), F.col("text")).alias("f")).select("role", "text", "f.*", chat.read_turn(F.col("f.formatted")).alias("read"))
    for row in out.collect():
        assert tuple(row["read"]) == (row.role or "", row.text or "")
        assert row.formatted.count(chat.END) == row.formatted.count(chat.BEGIN) == 1
        loss = row.formatted[row.loss_start - 1 :][: row.loss_length]
        assert re.sub(r"(?s)\\(.)", r"\1", loss) == (row.text if row.role == "assistant" else "")


def test_chat_records_never_vanish(spark):
    # Made-up chat records.
    records = [
        '{"system": "s", "messages": [{"role": "user", "content": [{"text": "a"}, {"type": "image"}, {"text": "b"}]}, {"role": "assistant", "content": "[1]"}]}',
        '{"system": "s", "messages": [{"role": "user", "content": "a"}]}',
        '{"question": "a", "answers": [{"value": "b"}]}',
        '{"answers": [{"value": "c"}, {"value": ""}], "question": null}',
        '{"messages": []}', '{"prompt": "", "response": ""}', "[]", "", None,
    ]
    turns = spark.createDataFrame([(i, 0, r) for i, r in enumerate(records)], "conv_id long, turn int, record string")
    rows = chat.format_conversations(turns).select("*", chat.read_turn(F.col("formatted")).alias("said")).orderBy("conv_id").collect()
    assert [(r.conv_id, *r.said) for r in rows if r.formatted] == [
        (0, "system", "s"), (0, "user", "a\n\nb"), (0, "assistant", "[1]"), (1, "system", "s"), (1, "user", "a")]
    lost = {r.conv_id: r.schema for r in rows if not r.formatted}
    assert [*lost] == [2, 3, 4, 5, 6, 7, 8] and lost[2] == lost[3] != lost[4]
    assert all(lost[i] for i in (2, 3, 4, 5)) and not any(lost[i] for i in (6, 7, 8))
