"""Text operators against brute-force versions on small made-up documents, odd rows included."""

from __future__ import annotations

import itertools
import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pyspark.sql import functions as F

from teamlens.llm import (
    decontamination, language_id, license_scan, line_dedup, lm_scoring, mixing, simhash_dedup,
)

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int"
NOTICE = "Shared footer line that many of these made-up pages carry along"
PASSAGE = "the quick silver engine hums below the old harbour bridge while seven gulls argue over bread and rope"


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared lines, no words, other scripts, and one very long text."""
    base = " ".join(f"word{i * 7 % 23} of tale{i % 11}" for i in range(60))
    return [
        base, base, base.replace("word7", "Word7"), base.replace("tale3 word", "tale3 changed word", 1), None, "", " \n\t\x0b", "ÉCOLE École  x",
        *[f"Head {i}\n  {NOTICE.upper() if i % 2 else NOTICE}\t\r\nbody {i}" for i in range(7)],
        f"Intro. {PASSAGE.upper()}! More.", PASSAGE.replace("seven", "sevn").replace(" ", "\n"),
        "Released under the MIT License. Again under the  MIT-license; CC BY-NC 4.0", "Apache License, Version 2.0\x00end", "!!! 123 ...",
        " ".join(f"long{i % 977}" for i in range(20_000)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", ["a", "b", None, "Z"][i % 4], 1, "x", 2) for i, t in enumerate(made_up_texts())]
    rows += [rows[0], (None, "no id here", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rows_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def by_key(frame, *columns):
    return sorted((tuple(r[c] for c in columns) for r in frame.collect()), key=str)


def test_repeated_lines_leave_all_but_the_last_document(docs):
    def key(line):
        return lowered(line.strip(SPACE))

    rows = rows_of(docs)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(-1 if doc_id is None else doc_id)
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc_id]
        expected.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = by_key(line_dedup.dedup_lines(docs), "doc_id", "n_lines", "n_dropped", "text")
    assert found == sorted(expected, key=str)
    assert sum(row[2] for row in found) == 6


def test_line_index_is_reversible(spark, docs):
    references = line_dedup.line_references(docs)
    repeated = line_dedup.repeated_keys(references)
    gone = docs.filter("doc_id in (24, 27, 42)").select("doc_id")
    after = line_dedup.repeated_keys(line_dedup.without_documents(references, gone))
    assert (repeated.count(), after.count()) == (1, 0)
    empty = line_dedup.update_filters(line_dedup.build_filters(repeated, 2), repeated, after, 2)
    assert all(not any(row["filter"]) for row in empty.collect())
    back = line_dedup.update_filters(empty, after, repeated, 2)
    assert sum(any(row["filter"]) for row in back.collect()) == 1


def test_cuckoo_filter_keeps_every_key_and_forgets_deleted_ones():
    import numpy as np

    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 70_000)
    made = line_dedup.CuckooFilter()
    made.insert(keys[:50_000])
    probe = line_dedup._Probe([{"shard": 0, "filter": made.to_bytes()}], 1)
    assert probe.known(keys[:50_000]).all()
    assert probe.known(keys[50_000:]).mean() < 0.01
    made.delete(keys[:50_000])
    assert not made.table.any() and not made.overflow


def plain_simhash(text):
    words = words_of(lowered(text))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(rows):
    lowest = {i: i for i in range(len(rows))}
    prints = [plain_simhash(text) for _, text in rows]
    part = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4:
            a, b = part[i], part[j]
            part = [a if p == b else p for p in part]
    for i in lowest:
        ids = [rows[j][0] for j in range(len(rows)) if part[j] == part[i] and rows[j][0] is not None]
        lowest[i] = min(ids, default=None)
    return [(rows[i][0], prints[i], lowest[i]) for i in range(len(rows))]


def test_simhash_groups(docs):
    found = simhash_dedup.near_duplicate_groups(docs).collect()
    assert sorted(((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found), key=str) == sorted(
        plain_components(rows_of(docs)), key=str
    )
    kept = simhash_dedup.one_per_group(docs, simhash_dedup.near_duplicate_groups(docs))
    groups = {c if c is not None else ("none", p) for _, p, c in plain_components(rows_of(docs))}
    assert kept.count() == len(groups) and kept.columns == docs.columns


def test_gray_index_finds_all_links():
    import numpy as np

    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**64, 40, dtype=np.uint64)
    values = np.repeat(centres, 12)
    for _ in range(3):
        values = values ^ (np.uint64(1) << draw.integers(0, 64, len(values)).astype(np.uint64))
    values = np.unique(values)
    u, v = simhash_dedup.GrayIndex(np.zeros(len(values), np.int64), values).links(4)
    part = {int(x): int(x) for x in values}

    def top(x):
        while part[x] != x:
            x = part[x]
        return x

    for a, b in zip(u.tolist(), v.tolist(), strict=True):
        part[top(a)] = top(b)
    for a, b in itertools.combinations(values.tolist(), 2):
        if (a ^ b).bit_count() <= 4:
            assert top(a) == top(b)
    plain = {int(x): int(x) for x in values}
    found, part = {x: top(x) for x in part}, plain
    for a, b in itertools.combinations(values.tolist(), 2):
        if (a ^ b).bit_count() <= 4:
            part[top(a)] = top(b)
    assert len(set(found.values())) == len({top(x) for x in part})


def test_simhash_links_of_a_large_bucket_need_little_memory():
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(0, 1 << 24, 8_000).astype(np.uint64))
    index = simhash_dedup.GrayIndex(np.zeros(len(values), np.int64), values)
    tracemalloc.start()
    u, _ = index.links(4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(u) and peak < 64 << 20


def test_simhash_buckets_stay_whole():
    value = np.repeat(np.arange(40), [1, 30, 2, 7] * 10)
    table = pa.table({"block": value // 20, "value": value % 20, "fingerprint": np.arange(len(value))})
    tables = list(simhash_dedup.whole_buckets(table.to_batches(max_chunksize=8), rows=16))
    assert len(tables) > 10 and pa.concat_tables(tables) == table
    seen = [set(zip(t["block"].to_pylist(), t["value"].to_pylist(), strict=True)) for t in tables]
    assert sum(map(len, seen)) == 40


def test_benchmark_passages_are_found_with_small_edits(spark, docs):
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, None), (3, ""), (4, "short"), (5, "nowhere " * 20)], "item_id long, text string")
    found = decontamination.contaminated_spans(docs, benchmark)
    assert {(r["doc_id"], r["item_id"], r["edits"] > 0) for r in found.collect()} == {(45, 1, False), (48, 1, True)}
    kept = decontamination.without_passages(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert decontamination.without_passages(docs, benchmark.limit(0)).count() == docs.count()


def test_quotes_of_the_shortest_length_are_found_at_any_offset():
    item = " ".join(f"{word}{i * i % 89}" for i, word in enumerate(PASSAGE.split() * 3))
    passages = decontamination.Passages([(1, item.encode())])
    size = decontamination.SHORTEST_QUOTE
    quotes = [item[at : at + size] for at in range(len(item) - size + 1) if " " not in (item[at], item[at + size - 1])]
    found = passages.in_texts([f"Made-up words before {quote} and others after it".encode() for quote in quotes])
    assert len(quotes) > 100 and all(found)


def test_mix_reaches_the_targets(spark):
    rows = [(i, "w " * (1 + i * i % 97), None, ["a", "b", "c", None][min(3, i % 7)], 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, mix long")
    mixed = mixing.mix_sources(docs, (5, 2, 1)).select("doc_id", "source", "mix.*").collect()
    sizes = defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += len(words_of(text))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level >= 3 * sizes[s]}
        for s in full or open_:
            targets[s] = 3 * sizes[s] if full else weights[s] * level
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    taken = defaultdict(int)
    for r in mixed:
        assert math.isclose(r["target"], targets[r["source"]]) and r["source_size"] == sizes[r["source"]] and r["copies"] <= 3
        taken[r["source"]] += r["size"] * r["copies"]
    assert all(abs(taken[s] - targets[s]) <= 200 for s in order)
    again = mixing.mix_sources(docs.repartition(5), (5, 2, 1)).select("doc_id", "source", "mix.*").collect()
    assert sorted(mixed) == sorted(again) if None not in sizes else sorted(mixed, key=str) == sorted(again, key=str)


def test_mix_handles_odd_rows(docs):
    mixed = mixing.mix_sources(docs, (5, 2, 1))
    assert mixed.count() == docs.count()
    assert mixing.take_copies(mixed).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0), (5, 2, 1)).count() == 0


def test_license_places(docs):
    phrases = {tuple(p.split()): label for p, label in license_scan.PHRASES.items()}
    expected = []
    for doc_id, text in rows_of(docs):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        at = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(p)]) == p]
        starts = [i for i, _ in at]
        expected.append((doc_id, len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))))
    scanned = license_scan.scan_licenses(docs)
    assert by_key(scanned, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(expected, key=str)
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in scanned.collect())


def test_license_notice_with_an_inserted_word(spark):
    text = "You may not use this file except in strict compliance with the License"
    found = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (found["n_base"], found["labels"]) == (0, "apache-2") and 0.75 <= found["score"] < 1


def test_word_model_equals_brute_force_and_mixing_model_learns(spark, docs):
    learnt = F.expr("doc_id % 2 = 0 or doc_id is null")
    training = docs.filter(learnt)
    counts = Counter(w for _, text in rows_of(training) for w in [*words_of(lowered(text)), "\n"])
    total, vocabulary = sum(counts.values()), len(counts)
    found = lm_scoring.score_texts(docs, learnt).collect()
    wanted = []
    for doc_id, text in rows_of(docs):
        tokens = [*words_of(lowered(text)), "\n"]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (vocabulary + 1))) for t in tokens)
        wanted.append((doc_id, len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 6)))
    assert sorted(((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found), key=str) == sorted(
        wanted, key=str
    )
    bits = {r["doc_id"]: r["bits_per_byte"] for r in found}
    assert bits[0] < 2 < bits[21] and all(r["score"] < 0 for r in found)


def predictions_of(strings, times):
    """Inputs of distinct strings whose counts are all there is, in the order of their places."""
    import numpy as np

    place, at = np.unique(lm_scoring.places(strings), return_inverse=True)
    times = np.bincount(at, times).astype(int)
    short = [lm_scoring.summed(lm_scoring.shortened(place, order), times) for order in range(lm_scoring.SHORT)]
    return place, lm_scoring.gated(lm_scoring.short_odds(place, short)[0], lm_scoring.long_odds(place, times)[0])


def test_bit_probabilities_sum_to_one():
    import numpy as np

    strings, _ = lm_scoring.byte_strings([PASSAGE.encode() * 5])
    context = strings[40] & lm_scoring.CONTEXT
    every = context | (np.arange(256, dtype=np.uint64) << np.uint64(40))
    place, inputs = predictions_of(np.concatenate((strings, every)), np.repeat([1, 0], [len(strings), 256]))
    model = lm_scoring.MixingModel()
    at = np.searchsorted(place, lm_scoring.places(every))
    scores = model.score(model.prepared(inputs, lm_scoring.byte_bits(place)), at, np.arange(256))
    assert math.isclose((10**scores).sum(), 1, rel_tol=1e-5)


def test_contexts_keep_their_own_counts_however_many_there_are():
    import numpy as np

    draw = np.random.default_rng(4)
    strings = np.unique(draw.integers(0, 1 << 48, 400_000, dtype=np.uint64))
    place, inputs = predictions_of(strings, np.ones(len(strings)))
    bits = lm_scoring.byte_bits(place) * 2.0 - 1
    lone = np.bincount(np.unique(place >> np.uint64(8), return_inverse=True)[1])[np.unique(place >> np.uint64(8), return_inverse=True)[1]] == 1
    assert lone.mean() > 0.99
    assert (inputs[lone][:, :, 5] == np.rint(np.log(1.4 / 0.4) * lm_scoring.SCALE) * bits[lone]).all()


def test_mixing_weights_learn_from_long_texts_and_go_on_within_a_text(spark):
    """Made-up text of more than 32 KB."""
    text = " ".join(f"long{i * i % 977} tale{i % 13}" for i in range(4000))
    other = "zq xj " * 400
    docs = spark.createDataFrame([(1, text), (2, other), (3, other[:60])], "doc_id long, text string").coalesce(1)
    learnt = F.col("doc_id") == 1
    strings = lm_scoring.part_strings(lm_scoring.in_parts(docs, learnt, "doc_id"))
    model = lm_scoring.train(lm_scoring.string_predictions(strings), lm_scoring.short_counts(strings))
    assert abs(model.weights - lm_scoring.MixingModel().weights).max() > 0.1
    bits = {r["doc_id"]: r["bits_per_byte"] for r in lm_scoring.score_texts(docs, learnt).collect()}
    assert bits[2] < 0.9 * bits[3]


def test_scores_do_not_depend_on_how_texts_are_dealt_into_parts(spark):
    """Made-up texts, some learnt from; with small parts the same strings occur in many of them."""
    rows = [(i, " ".join(f"word{i * k % 31}" for k in range(300))) for i in range(12)] + [(12, None), (None, "")]
    docs, learnt = spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 3 != 0
    whole = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs.coalesce(1), learnt).collect()}
    spread = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs.repartition(7), learnt).collect()}
    assert len(whole) == len(rows) and all(math.isclose(whole[i], spread[i], rel_tol=1e-5) for i in whole)
    nothing_learnt = lm_scoring.score_texts(docs, F.lit(False)).collect()
    assert len(nothing_learnt) == len(rows) and all(r["train_tokens"] == 0 and r["score"] < 0 for r in nothing_learnt)
    assert lm_scoring.score_texts(docs.limit(0), learnt).count() == 0


def test_language_id_on_held_out_texts(spark):
    """Invented text built from each language's common words."""
    common = {
        "en": "the of and to in is that it was for with as on be at by this have from",
        "fr": "le la les et des en un du une que est pour qui dans ce il au sur ne pas",
        "de": "der die und den von zu das mit sich des auf nicht ein eine als auch es an",
        "es": "el los que las por con una su para como más pero sus le ya porque esta muy",
    }
    rows = []
    for i in range(400):
        lang = sorted(common)[i % 4]
        words = common[lang].split()
        rows.append((i, " ".join(words[(i * k + k * k) % len(words)] for k in range(1, 30)), lang))
    data = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 ... 7", "en"), (902, "", None)], "doc_id long, text string, lang string")
    model = language_id.train(data.filter("doc_id % 3 <> 1"))
    found = {r["doc_id"]: r["language"] for r in language_id.with_language(data, model).collect()}
    held_out = [row for row in rows if row[0] % 3 == 1]
    assert sum(found[i]["lang"] == lang for i, _, lang in held_out) >= 0.95 * len(held_out)
    assert all((found[i]["lang"], found[i]["score"]) == ("und", 0) for i in (900, 901, 902))
    nothing = language_id.with_language(data, language_id.train(data.limit(0)))
    assert {r["language"]["lang"] for r in nothing.collect()} == {"und"}


def test_numbers_and_signs_are_no_letters(spark):
    rows = [("the cat and the dog", "en"), ("le chat et le chien", "fr")]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([("½ ² 12 ① Ⅳ _",), ("",), (None,), ("2 é",)], "text string")
    found = [row["language"]["lang"] for row in language_id.with_language(texts.coalesce(1), model).collect()]
    assert found[:3] == ["und"] * 3 and found[3] in ("en", "fr")


@pytest.mark.parametrize("languages", [2, 3, 5, 9, 40])
def test_codewords_differ(languages):
    codes = language_id.codewords(languages)
    distances = [(a != b).sum() for a, b in itertools.combinations(codes, 2)]
    assert min(distances) >= 1 and all(abs(column.sum()) < languages for column in codes.T)




def test_stages_leave_extra_columns_alone(spark):
    """Made-up documents whose extra columns are called like the operators' own."""
    extra = ["mix", "target", "source_size", "first", "rate", "nth", "cell", "language", "passages", "kept_row"]
    texts = [f"the {w} and the dog went over the old bridge to see what there was in the {w} by the harbour" for w in "cat cow hen pig fox owl".split()]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in extra})
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    named = mixing.mix_sources(docs, (5, 2, 1), name="copies_of")
    kept = [
        mixing.take_copies(named, "copies_of"), decontamination.without_passages(docs, benchmark),
        simhash_dedup.one_per_group(docs, simhash_dedup.near_duplicate_groups(docs)),
    ]
    for rows in kept:
        found = rows.collect()
        assert rows.columns == docs.columns and found
        assert all(row[name] == f"{name}{row['doc_id']}" for row in found for name in extra)
