import numpy as np
import pytest

from starmart.llm.token_counts import count_document_tokens, list_token_files
from tests.helpers import row_multiset, make_df

EOS_TOKEN_ID = 256


def find_document_spans(ids: list[int]) -> list[tuple]:
    spans, start = [], 0
    for i, token in enumerate(ids):
        if token == EOS_TOKEN_ID:
            spans.append((len(spans), start, i - start, True))
            start = i + 1
    return spans + [(len(spans), start, len(ids) - start, False)] * (start < len(ids))


@pytest.mark.parametrize(("id_type", "block_tokens"), [("<u2", 8), (">u4", 1 << 20)])
def test_token_counts_match_sequential_scan(spark, tmp_path, id_type, block_tokens):
    # The EOS byte pattern also spans two adjacent ids of 1; that unaligned match must be ignored.
    mixed_ids = np.random.default_rng(1).choice(
        [EOS_TOKEN_ID, 0, 1, 65_535], 500, p=[0.1, 0.3, 0.3, 0.3]
    )
    files = {
        "mixed 100%.bin": mixed_ids.tolist(),
        "long.bin": [1] * 100 + [EOS_TOKEN_ID] + [1] * 35,
        "at block ends.bin": [1] * 7
        + [EOS_TOKEN_ID, EOS_TOKEN_ID]
        + [1] * 6
        + [EOS_TOKEN_ID],
        "unended.bin": [1] * 16,
        "empty.bin": [],
    }
    for name, ids in files.items():
        np.array(ids, id_type).tofile(tmp_path / name)
    listing_df = list_token_files(spark, str(tmp_path))
    dirty_listing_df = listing_df.union(listing_df).union(
        make_df(spark, [(None, 8)], "file string, bytes long")
    )
    name_collision_df = dirty_listing_df.selectExpr("*", "1 AS total")

    counts_df = count_document_tokens(
        name_collision_df, EOS_TOKEN_ID, id_type, block_tokens
    )
    actual_df = counts_df.selectExpr(
        "url_decode(substring_index(file, '/', -1))", *counts_df.columns[1:]
    )
    assert row_multiset(actual_df) == row_multiset(
        (name, *row) for name, ids in files.items() for row in find_document_spans(ids)
    )


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x01")
    with pytest.raises(Exception, match="cut.bin ends within a token id"):
        count_document_tokens(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID)


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert (
        count_document_tokens(
            list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID
        ).count()
        == 0
    )
