"""Main text of web pages, found by comparing each page with its nearest neighbours.

Pages of one host are sorted by URL path, so that the pages before and after are
the nearest. The page's lines are aligned with those of each by longest common
subsequence, and lines that both share are deleted as the site's own. Shared lines
inside a declared article are kept, since articles quote and repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.page_lines import ARTICLE, FURNITURE, page_lines
from paymart.llm.ranges import with_ranges

RANGE_BYTES = 16 << 20
#: Shared lines with more than this share of a page's text are no site lines: with one neighbour, with two.
MOST_OF_PAGE = (0.5, 0.8)
_TABLE_CELLS = 1 << 28


def _rows(one: list[str], two: list[str]) -> Iterator[int]:
    """After each line of ``one``, a bit per line of ``two``: zero where the common subsequence grows."""
    places: dict[str, int] = {}
    for i, line in enumerate(two):
        places[line] = places.get(line, 0) | (1 << i)
    full = (1 << len(two)) - 1
    row = full
    for line in one:
        match = row & places.get(line, 0)
        row = ((row + match) | (row - match)) & full
        yield row


def _growth(one: list[str], two: list[str]) -> np.ndarray:
    """Length of the longest common subsequence of ``one`` and each start of ``two``."""
    row = (1 << len(two)) - 1
    for row in _rows(one, two):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(two) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(two)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def shared_lines(one: list[str], two: list[str]) -> list[int]:
    """Places in ``one`` of the lines of a longest common subsequence with ``two``."""
    start, end = 0, 0
    while start < min(len(one), len(two)) and one[start] == two[start]:
        start += 1
    while end < min(len(one), len(two)) - start and one[-1 - end] == two[-1 - end]:
        end += 1
    edges = [*range(start)], [*range(len(one) - end, len(one))]
    one, two = one[start : len(one) - end], two[start : len(two) - end]
    if not one or not two:
        return edges[0] + edges[1]
    if len(one) > 1 and len(one) * len(two) > _TABLE_CELLS:
        half = len(one) // 2
        cut = int((_growth(one[:half], two) + _growth(one[half:][::-1], two[::-1])[::-1]).argmax())
        inner = shared_lines(one[:half], two[:cut]) + [half + i for i in shared_lines(one[half:], two[cut:])]
    else:
        rows, inner, j = [*_rows(one, two)], [], len(two) - 1
        for i in range(len(one) - 1, -1, -1):
            # The last zero at or before j is where the present subsequence ends.
            zeros = ~rows[i] & ((1 << (j + 1)) - 1)
            before = ~rows[i - 1] & ((1 << (j + 1)) - 1) if i else 0
            if zeros.bit_count() > before.bit_count():
                inner.append(i)
                j = zeros.bit_length() - 2
        inner.reverse()
    return edges[0] + [start + i for i in inner] + edges[1]


def main_text(lines: list[tuple[str, int]], neighbours: list[list[tuple[str, int]]]) -> str:
    """The page's own lines, one per row of the result.

    Lines that all neighbours share belong to the site, unless they are most of
    the page: then the neighbours hold the same text.
    """
    texts = [text for text, _ in lines]
    shared = [set(shared_lines(texts, [text for text, _ in other])) for other in neighbours]
    shared = set.intersection(*shared) if shared else set()
    size = lambda places: sum(len(texts[i]) for i in places if lines[i][1] != FURNITURE)
    if size(shared) > MOST_OF_PAGE[len(neighbours) > 1] * size(range(len(texts))):
        shared = set()
    return "\n".join(text for i, (text, kind) in enumerate(lines) if kind == ARTICLE or (kind != FURNITURE and i not in shared))


def _with_company(rows: DataFrame) -> DataFrame:
    """Move pages that are alone of their host in a range to the neighbouring range that holds others of it.

    A range has at most two such pages, its first and its last.
    """
    host = Window.partitionBy("host").orderBy("range")
    places = rows.groupBy("host", "range").agg(F.count("*").alias("n"))
    to = F.coalesce(F.lag("range").over(host), F.when(F.lead("n").over(host) > 1, F.lead("range").over(host)))
    alone = places.withColumn("to", to).filter("n = 1 and to is not null").drop("n")
    return rows.join(F.broadcast(alone), ["host", "range"], "left").withColumn("range", F.coalesce("to", "range")).drop("to")


def extract_articles(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """The main text of every page: the id, the URL, ``text`` and ``n_chars``.

    Pages are compared within ranges of about ``range_bytes`` of markup in the order of URL path,
    query and id, so that a large host, or pages without a URL, are shared among many tasks. A
    page without neighbour on its host keeps all lines outside menus, headers,
    footers and the like. Null and empty pages give an empty text. Only the three named columns are read.
    """
    url = F.lower(F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#]*@)?|#.*$", ""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), url.alias("place"))
    address = F.substring_index("place", "?", 1)
    query = F.substring(F.col("place"), F.length(address) + 1, F.length("place"))
    key = F.concat_ws("\0", address, query, F.col("id").cast("string"))
    rows = rows.select("id", "url", "html", F.substring_index(address, "/", 1).alias("host"), key.alias("key"))
    rows, ranges = with_ranges(rows, "key", F.coalesce(F.octet_length("html"), F.lit(0)), range_bytes)
    rows = _with_company(rows) if ranges > 1 else rows
    ordered = rows.repartitionById(ranges, "range").sortWithinPartitions("range", "key", "html")

    def parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*[batch.column(name) for name in ("id", "url", "html", "range", "host")]):
                page, url, markup, part, host = (value.as_py() for value in row)
                yield page, url, page_lines(markup or ""), (part, host)

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        before, now = None, None
        for after in chain(parsed(batches), [None]):
            if now:
                text = main_text(now[2], [other[2] for other in (before, after) if other and other[3] == now[3]])
                yield now[0], now[1], text, len(text)
            before, now = now, after

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = extracted(batches)
        while some := [*islice(found, 500)]:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*some), (kinds["id"], pa.string(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "url", "text", "n_chars"])

    kinds = {"id": pages.select(id_col).limit(0).toArrow().schema.field(0).type}
    kind = rows.schema["id"].dataType.simpleString()
    found = ordered.mapInArrow(extract, f"id {kind}, url string, text string, n_chars long")
    return found.withColumnRenamed("id", id_col)
