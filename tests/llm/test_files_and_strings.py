"""Archives and token shards read back, articles and removed strings against plain computations. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paymart.llm import language_codes, page_diff, simhash, storage, substring_dedup, text_arrays, token_shards, warc
from paymart.llm.ranges import with_ranges
from paymart.llm.storage import stored


def test_removed_strings_equal_a_plain_search(documents):
    rng = random.Random(7)
    noise = lambda n: "".join(rng.choices("abcdef é", k=n))
    shared = noise(500)
    texts = [None, "", "short", "a" * 900, shared, shared, noise(50) + shared[:260] + noise(99) + shared[100:299], noise(700)]
    texts += [noise(rng.randint(0, 40)) + shared[rng.randint(0, 200) :] + noise(30) for _ in range(20)]
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_strings(documents(texts)).collect()}
    data = [(text or "").encode() for text in texts]
    counts = Counter(text[i : i + 200] for text in data for i in range(len(text) - 199))
    for number, text in enumerate(data):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if counts[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        row = found[number]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), int(gone.sum()), runs)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert substring_dedup.remove_repeated_strings(documents([])).count() == 0


def test_archives_hold_every_page_and_are_the_same_each_time(spark):
    texts = [None, "", "<p>é</p>", "<p>é</p>", "x" * 5000, "<b>\r\n\r\n</b>"]
    pages = spark.createDataFrame([(i, f"http://h/{i} \n" if i else None, t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    folder, files = warc.write_archives(pages, file_bytes=1500, range_bytes=2000)
    found = {int(r.key): r for r in warc.read_archives(spark, folder).collect()}
    assert [found[i].refers_to for i in range(6)] == ["1", None, "3", None, None, None]
    assert all(bytes(found[i].payload) == (texts[i] or "").encode() for i in (1, 3, 4, 5)) and found[2].payload_bytes == 9
    again = warc.write_archives(pages.repartition(3), file_bytes=1500, range_bytes=2000)[1]
    assert sorted(files.collect(), key=str) == sorted(again.collect(), key=str) and files.count() > 1
    assert warc.read_archives(spark, warc.write_archives(pages.limit(0))[0]).count() == 0


def test_articles_without_the_site_around_them(spark):
    site = "<nav><a>Home</a></nav><div>Call us today</div>{}<div class='comments'>Nice!</div><footer>(c)</footer>"
    pages = [
        ("http://h/a/1", site.format("<div><p>One &amp;\n two<p>Third</div>")),
        ("http://h/a/2", site.format("<div><p>Four</p></div>")),
        ("http://h/a/3", site.format("<article><h1>Call us today</h1><p>Five</article>")),
        ("http://other/", "<script>a</p>b</script><p>Alone"),
        (None, None),
    ]
    table = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_diff.extract_articles(table).collect()}
    assert found == {0: "One & two\nThird", 1: "Four", 2: "Call us today\nFive", 3: "Alone", 4: ""}
    assert page_diff.extract_articles(table.limit(0)).count() == 0


PAGES = [
    ("<div>{}<p>One is the text.</p><p>Two is more of it.</p></div><article>A teaser</article>", "One is the text.\nTwo is more of it.\nA teaser"),
    ("<h1>{} news</h1><p>The same long story is told here.</p><p>And it goes on for a while.</p>", None),
    (
        "<article>{}<section class='notice-of-motion'>A motion</section><div class=related-work>Others</div></article>",
        "A motion\nOthers",
    ),
    ('<article>{}<p class="advert">Buy now</p><p>Text <span class="ad">Buy <b>this</b></span>goes on</p></article>', "Text goes on"),
    ('<article>{}<p class="a"">Quoted</p><p title=\'x>y\'>Not</p></article>', "Quoted\nNot"),
]


@pytest.mark.parametrize(("page", "text"), PAGES)
def test_text_of_pages_that_are_easily_misread(spark, page, text):
    rows = [(i, f"http://h/{i}", page.format(name), "host", 1) for i, name in enumerate(("First", "Second"))]
    found = page_diff.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, range string, host int"))
    for r, name in zip(found.orderBy("page_id").collect(), ("First", "Second")):
        whole = f"{name} news\nThe same long story is told here.\nAnd it goes on for a while."
        assert r.text == (whole if text is None else f"{name}\n{text}")


def test_pages_without_an_address_are_shared_among_tasks(spark):
    rows = [(i, None if i % 2 else f"http://h/index.php?id={i}", f"<p>Menu</p><p>Page {i} has its text</p>") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = page_diff.extract_articles(pages, range_bytes=1500).withColumn("task", F.spark_partition_id()).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Page {i} has its text" for i, _, _ in rows}
    tasks = Counter((r.task, r.url is None) for r in found)
    assert len(tasks) > 8 and max(tasks.values()) < 100


def test_every_range_has_a_task_of_its_own(spark):
    pages = spark.createDataFrame([(i, "u", "x" * 100) for i in range(300)], "page_id long, url string, html string")
    rows, ranges = with_ranges(pages, "page_id", F.octet_length("html"), 1500)
    placed = rows.repartitionById(ranges, "range").select("range", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(placed) == len({r.range for r in placed}) == len({r.task for r in placed}) == ranges > 15


def test_training_order_does_not_depend_on_the_number_of_cores(spark, documents, vocabulary, monkeypatch):
    rng = random.Random(9)
    docs = stored(documents(["".join(rng.choices("ab c", k=200)) for _ in range(300)]).repartition(12), "test-documents")
    found, context = [], type(spark.sparkContext)
    share = context.broadcast

    def share_and_change(self, value):
        """What the first read found is broadcast before the second begins."""
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", cores.pop(0))
        return share(self, value)

    monkeypatch.setattr(context, "broadcast", share_and_change)
    for cores in ([2, 16], [16, 2]):
        folder, index = token_shards.write_training_order(docs, vocabulary, length=32, shard_sequences=100)
        found.append(token_shards.read_sequences(folder, 0, index.count(), 32, 100).tobytes())
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert found[0] == found[1]


def test_names_of_object_storage_are_understood(monkeypatch):
    seen = []
    monkeypatch.setattr(storage, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=seen.append), LocalFileSystem=lambda: "local"))
    for path in ("s3a://bucket/a", "s3://bucket/a", "file:/a", "file:///a", "hdfs://host/a"):
        storage.opened(path)
    assert seen == ["s3://bucket/a", "s3://bucket/a", "file:///a", "file:///a", "hdfs://host/a"]
    assert storage.opened("/a") == ("local", "/a")


def test_token_shards_hold_every_document_in_training_order(spark, documents, vocabulary):
    for total in (1, 2, 7, 1000):
        assert sorted(token_shards.training_slots(np.arange(total), total)) == list(range(total))
    rng = random.Random(8)
    texts = [None, "", "\xa0\n\nx", "q\xa0\n\n", *["".join(rng.choices("ab  \né1!", k=rng.randint(0, 400))) for _ in range(60)]]
    docs = stored(documents(texts).repartition(3), "test-documents")
    folder, index = token_shards.write_training_order(docs, vocabulary, length=32, shard_sequences=10)
    rows = index.orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    tokens = token_shards.read_sequences(folder, 0, len(rows), 32, 10)
    assert (token_shards.read_sequences(folder, 7, 9, 32, 10) == tokens[7:16]).all()
    coder = token_shards.Tokenizer(open(vocabulary, "rb").read())
    want = {i: [*coder.coder.encode_ordinary(text or ""), coder.end] for i, text in enumerate(texts)}
    pieces: Counter = Counter()
    for row, sequence in zip(rows, tokens):
        place = 0
        for doc, count in zip(row.doc_ids, row.doc_tokens):
            part = sequence[place : place + count].tolist()
            assert any(want[doc][i : i + count] == part for i in range(len(want[doc])))
            pieces[doc] += count
            place += count
    assert pieces == {i: len(ids) for i, ids in want.items()}


@pytest.fixture()
def tiny_parts(monkeypatch):
    """Texts count as long from 500 bytes on."""
    monkeypatch.setattr(text_arrays.slices, "__defaults__", (500,))
    monkeypatch.setattr(text_arrays.text_parts, "__defaults__", (0, 500))
    monkeypatch.setattr(text_arrays.word_pieces, "__defaults__", (500,))
    monkeypatch.setattr(language_codes, "PREDICT_BYTES", 500)


def test_long_texts_give_the_same_in_parts(documents, tiny_parts, request):
    rng = random.Random(11)
    noise = lambda n: "".join(rng.choices("abcdef é\n", k=n))
    shared = noise(900)
    docs = documents([noise(3000) + shared + noise(50) + shared[:450], noise(700), shared[100:] + noise(2000), None, "", noise(99)], langs=[*"aabbab"])
    model = language_codes.fit_languages(docs, "doc_id", "text", "lang")

    def results():
        yield substring_dedup.remove_repeated_strings(docs)
        yield simhash.fingerprints(docs)
        yield language_codes.identify_language(docs, model).select("doc_id", "lang_pred", F.round("score", 1))

    parts = [sorted(map(tuple, frame.collect())) for frame in results()]
    request.getfixturevalue("monkeypatch").undo()
    assert parts == [sorted(map(tuple, frame.collect())) for frame in results()]
    assert sum(row[2] for row in parts[0]) > 2000


def test_memory_of_the_tokenizer_stays_near_the_size_of_its_texts(vocabulary):
    rng = random.Random(3)
    made_up = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(5000)]
    texts = pa.array([" ".join(rng.choices(made_up, k=1000)) for _ in range(700)])
    coder = token_shards.Tokenizer(open(vocabulary, "rb").read())
    text_arrays._POWERS.clear()
    tracemalloc.start()
    try:
        coder(texts)
        assert tracemalloc.get_traced_memory()[1] < 22 * texts.nbytes
    finally:
        tracemalloc.stop()
