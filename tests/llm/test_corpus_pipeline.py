from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spokehouse.llm.queries import WORD_TOKENIZER
from spokehouse.scratch import materialize
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
)


@pytest.fixture(autouse=True)
def library():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


def test_each_stage_processes_previous_stage_output(spark, library):
    langs = ("north", "south")
    passage = generate_text("passage", 120)
    clean_rows = [
        (
            n,
            generate_text(n, 100, langs[n % 2]),
            langs[n % 2],
            "hot" if n % 5 else "rare",
        )
        for n in range(800)
    ]
    dirty_rows = [
        (800, "Qzxv jkkp vvzq", None, "hot"),
        (801, generate_text("mislabelled", 100, "south"), "north", "hot"),
        (802, clean_rows[0][1], "north", "hot"),
        (803, clean_rows[2][1] + " ed", "north", "hot"),
        *(
            (doc_id, f"{generate_text(doc_id, 100)} {doc_id}{passage}", "north", "hot")
            for doc_id in (804, 805)
        ),
    ]
    docs_df = documents(spark, [*clean_rows, *dirty_rows, *make_edge_case_rows()])
    outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        outputs.append(collect_by_id(docs_df))
    classified, deduplicated, trimmed, mixed, tokenized = outputs

    assert (
        set(classified) == {*range(800), 801, 802, 803, 804, 805, 904, 905, None}
        and classified[801].lang == "south"
    )
    assert set(classified) - set(deduplicated) == {802, 803}
    assert {
        doc_id for doc_id in deduplicated if trimmed[doc_id] != deduplicated[doc_id]
    } - {905} == {804, 805}
    assert (trimmed[804].text, trimmed[804].n_chars) == (
        f"{generate_text(804, 100)} 804",
        len(generate_text(804, 100)) + 4,
    )
    rare_count, hot_count = (
        sum(row[0] in mixed for row in clean_rows if row[3] == source)
        for source in ("rare", "hot")
    )
    assert set(mixed) < set(trimmed) and rare_count / 160 - 0.1 > hot_count / 640 > 0.4
    assert all(
        tokenized[n].token_ids == library.encode(mixed[n].text).ids
        for n in set(mixed) - {905}
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [904, 905, 905, 905, None]),
        ("near_duplicates", [900, 901, 902, 903, 904, 905, 905, None, None]),
        ("repeated_passages", [903, 904, 905, None]),
        ("mixing", [903, 904, 905, 905, 905, None]),
        ("tokenization", [row[0] for row in make_edge_case_rows()]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, kept):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, make_edge_case_rows()), ""
    )
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert (
        id_counts and id_counts <= Counter(kept)
        if name == "mixing"
        else id_counts == Counter(kept)
    )


def test_run_returns_no_rows_for_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
