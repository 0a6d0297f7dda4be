"""The audit of sources against SQL over small, made-up texts, with one and with several transducers."""

import random

import numpy as np
import pytest

from quarry.llm import source_divergence
from quarry.llm.source_divergence import SOURCE_DIVERGENCE_SQL, TERM_BYTES, Transducer, audit_sources
from tests.compare import assert_same_bag, duck_rows, spark_rows


def made_up_rows() -> list[tuple]:
    draw = random.Random(9)
    words = ["".join(draw.choices("abÀéñ中Z", k=draw.randint(1, 5))) for _ in range(60)]
    rows = []
    for i in range(400):
        lang, source = draw.choice(["en", "de", None, ""]), draw.choice(["a", "a", "a", "b", "ç", None])
        text = "".join(draw.choice(words[:30 + 10 * len(source or "")]) + draw.choice([" ", "1", "_", "\n", "[", "\x7f"])
                       for _ in range(draw.randint(0, 40)))
        rows.append((i, text, lang, source, "clash", "clash"))
    return [*rows, rows[0], rows[0], (401, None, "en", "empty", None, None), (402, "abc " * 50_000, "en", "long", None, None),
            (403, "rare words", "xx", "a", None, None), (404, "rare words", "xx", "b", None, None), (405, "", "yy", "a", None, None)]


@pytest.mark.parametrize("run_terms,cells", [(250_000, 4_000_000), (7, 12)])
def test_same_as_sql(spark, monkeypatch, run_terms, cells):
    monkeypatch.setattr(source_divergence, "RUN_TERMS", run_terms)
    monkeypatch.setattr(source_divergence, "MATRIX_CELLS", cells)
    import duckdb

    documents = spark.createDataFrame(made_up_rows(), "doc_id bigint, text string, lang string, source string, term string, n string")
    con = duckdb.connect()
    con.register("documents", documents.toPandas())
    names, want = duck_rows(con, SOURCE_DIVERGENCE_SQL)
    got = audit_sources(documents.repartition(3))
    assert got.columns == names
    assert {row[2] for row in want} == {"pair", "term"}
    assert_same_bag(spark_rows(got), want)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_transducer_gives_the_order_of_its_terms():
    draw = random.Random(2)
    terms = sorted({"".join(draw.choices("abcé", k=draw.randint(1, 6))).encode() for _ in range(500)})
    known = terms[::2]
    transducer = Transducer(Transducer.arcs_of(known))
    text = np.frombuffer(b" " + b" ".join(t.upper() for t in terms) + b" ", np.uint8)
    starts = np.cumsum([1, *(len(t) + 1 for t in terms[:-1])])
    assert transducer.positions(text, starts).tolist() == [known.index(t) if t in known else -1 for t in terms]
    # Endings are shared: far fewer states than a tree of all terms has.
    assert len(transducer.next) // transducer.width < len({t[:i] for t in known for i in range(len(t) + 1)}) / 2
    assert TERM_BYTES[ord("A")] == ord("a")
