"""Licence wordings, benchmark passages against plain alignment, and the whole pipeline on made-up rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from teamlens.llm import decontamination, license_scan
from teamlens.llm.license_texts import APACHE_2, BSD, GPL, ISC, LGPL, LICENSE_TEXTS, MIT

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept_row string"


def labels_of(spark, texts: list[str]) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["labels"] for r in license_scan.scan_licenses(rows).orderBy("doc_id").collect()]


def test_any_part_of_a_license_names_it(spark):
    later = {
        "mit": MIT[MIT.index("THE SOFTWARE IS PROVIDED") :], "apache-2": APACHE_2[APACHE_2.index("Unless required") :],
        "bsd": BSD[BSD.index("3. Neither") : BSD.index("THIS SOFTWARE")], "isc": ISC[ISC.index("IN NO EVENT") :],
    }
    assert labels_of(spark, [f"// {text}\n code()" for text in later.values()]) == list(later)


def test_similar_licenses_are_told_apart(spark):
    assert labels_of(spark, list(LICENSE_TEXTS)) == list(LICENSE_TEXTS.values())
    assert labels_of(spark, [GPL, LGPL]) == ["gpl", "lgpl"]
    official = "This work is licensed under a Creative Commons {} International License."
    names = ["Attribution 4.0", "Attribution-ShareAlike 4.0", "Attribution-NonCommercial 4.0", "Attribution-NonCommercial-ShareAlike 4.0"]
    assert labels_of(spark, [official.format(name) for name in names]) == ["cc-by", "cc-by-sa", "cc-by-nc", "cc-by-nc-sa"]
    assert labels_of(spark, ["The software is provided to all members of the public, subject to conditions.", ""]) == ["", ""]


def fewest_edits(window: bytes, text: bytes) -> int:
    """Edits between ``window`` and the part of ``text`` nearest to it, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, wanted in enumerate(window, 1):
        before, row[0] = row[0], i
        for j, byte in enumerate(text, 1):
            before, row[j] = row[j], min(before + (wanted != byte), row[j] + 1, row[j - 1] + 1)
    return row[-1] if not text else min(row)


def test_leaks_are_those_found_by_aligning_every_window():
    chance = random.Random(4)
    items = [" ".join(chance.choice("amber birch cobalt dune ember fjord".split()) + str(chance.randrange(90)) for _ in range(n)) for n in (3, 11, 17)]
    texts = [b"", b"amber", items[0].encode()]
    for edits in range(0, 12):
        quote = list(chance.choice(items[1:]))
        for _ in range(edits):
            at = chance.randrange(len(quote))
            quote[at : at + 1] = chance.choice(["", "z", quote[at] + "q"])
        texts.append(("made-up start " + "".join(quote) + " and end").encode())
    passages = decontamination.Passages([(i, item.encode()) for i, item in enumerate(items)])
    expected = [set() for _ in texts]
    for item, start, end, limit in zip(passages.item.tolist(), passages.start, passages.end, passages.edits, strict=True):
        for found, text in zip(expected, texts, strict=True):
            if item not in found and fewest_edits(passages.text[start:end], decontamination.normalised(text)) <= limit:
                found.add(item)
    assert [{hit[0] for hit in hits} for hits in passages.in_texts(texts)] == expected
    assert 3 < sum(map(len, expected)) < len(texts)


def test_an_item_quoted_twice_is_reported_from_first_to_last(spark):
    item = "forty invented lanterns drifted over the quiet canal before anyone had counted the boats twice that night"
    text = f"{item}. {'Other words in between. ' * 40}{item}"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = decontamination.contaminated_spans(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["start"], r["passages"], r["edits"]) for r in found] == [(1, 7, 0, 2, 0)]
    assert found[0]["end"] == len(decontamination.normalised(text.encode()))


@pytest.fixture
def tables(spark, scratch):
    """A folder with made-up ``documents`` and ``benchmark`` tables."""
    chance = random.Random(8)
    words = {
        "en": "the river keeper thought that every small bridge would hold when winter water came with ice and wind".split(),
        "de": "der alte müller glaubte nicht dass jede kleine brücke halten würde wenn das winterwasser mit eis kam".split(),
    }
    rows = [
        (i, " ".join(chance.choices(words[lang], k=80)), lang, ["a", "b", None][i % 3], 1, "extra")
        for i, lang in enumerate(["en", "de"] * 60)
    ]
    leak = "seventy patient herons stood along the flooded railway line and waited until the last goods train had gone by"
    rows += [(200 + i, rows[4][1], "en", "a", 1, None) for i in range(5)]
    rows += [(300, f"{rows[0][1]} {leak} {rows[2][1]}", "en", "b", 1, None), (301, None, None, None, None, None), (302, "12 ½ !", "en", "a", 1, "")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_pipeline_stages_take_effect_one_after_another(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables)
        assert docs.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
        kept.append({r["doc_id"] for r in docs.collect()})
    clean = set(range(120))
    assert kept == [clean | {*range(200, 205), 300}, clean | {300}, clean]
    index = corpus_pipeline.run(spark, tables).orderBy("start").collect()
    assert {r["doc_id"] for r in index} <= clean and len(index) > 60
    assert [r["start"] for r in index] == [sum(r["n_tokens"] for r in index[:i]) for i in range(len(index))]


def test_pipeline_of_empty_tables(spark, tables, scratch):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{scratch}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
