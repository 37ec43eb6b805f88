"""Test that the manifest matches a reference Merkle tree and its proofs detect modified rows."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopgrade.llm import merkle
from tests.llm.corpus import documents, generate_text, table


def digest(*inputs):
    return sha256("".join(inputs).encode()).hexdigest()


def plain_leaf(row):
    values = (row[name] for name in merkle.FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_reference_tree(leaves, fanout):
    """Return the Merkle root and the inclusion proof for each leaf."""
    nodes, proofs, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                ("".join(groups[group][:offset]), "".join(groups[group][offset + 1 :]))
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def build_reference_manifest(rows, fanout=merkle.FANOUT):
    """Return a (row, leaf digest, subroot, root, proof) tuple for each row."""
    rows = sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, plain_leaf(r))
    )
    langs = sorted(
        {r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode())
    )
    groups = [[row for row in rows if row["lang"] == lang] for lang in langs]
    subtrees = [
        build_reference_tree(list(map(plain_leaf, group)), fanout) for group in groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row, plain_leaf(row), subroot, root, (*proof, *subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]


def make_edge_case_documents():
    rng = random.Random(1)
    lang_counts = {
        "en": 200,
        "de": 65,
        "fr": 64,
        "": 9,
        None: 8,
        "é": 2,
        "￮": 1,
        "🍵": 1,
        "Z": 1,
    }
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    ids = rng.sample(range(-(10**6), 10**12), len(langs))
    texts = [
        None,
        "",
        "-",
        "Ä茶🍵 Tea",
        "Long " * 200_000,
        *(generate_text(i, 4).title() for i in ids),
    ]
    return [
        {
            "doc_id": i,
            "lang": lang,
            "text": text,
            "source": rng.choice([None, "", "web"]),
        }
        | {"n_chars": text and len(text) or None}
        for i, lang, text in zip(ids, langs, texts)
    ]


@pytest.mark.parametrize(
    ("rows", "fanout"),
    [
        (
            make_edge_case_documents()
            + make_edge_case_documents()[5:8] * 7
            + [{"doc_id": None, "lang": "en"}],
            8,
        ),
        ([{"doc_id": i // 2, "text": str(i)} for i in range(7)], 2),
        (["a lone leaf is its own root"], 8),
    ],
    ids=["odd rows", "one group with tied keys", "one row"],
)
def test_manifest_matches_reference_tree(spark, configure, rows, fanout):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    manifest_df = merkle.build_manifest(documents(spark, rows), fanout=fanout)
    expected = build_reference_manifest(table(rows).to_pylist(), fanout)
    actual = Counter(
        (*entry[:-1], tuple(entry.proof)) for entry in manifest_df.collect()
    )
    assert actual == Counter((row["doc_id"], *rest) for row, *rest in expected)
    assert merkle.verify(manifest_df, "leaf").filter("NOT verified").isEmpty()


def test_only_changed_and_missing_rows_fail_verification(spark):
    rows = [
        {"text": generate_text(i, 3), "lang": "en" if i % 3 else "de"}
        for i in range(12)
    ]
    manifest_df = merkle.build_manifest(documents(spark, rows))
    rows[3]["text"] += " "
    rows[4]["source"] = ""
    current_df = documents(spark, rows[:-1]).select(
        "doc_id", merkle.leaf_digest().alias("now")
    )
    result_df = merkle.verify(
        manifest_df.join(current_df, "doc_id", "left"), F.col("now")
    )
    assert {row.doc_id for row in result_df.filter("NOT verified").collect()} == {
        3,
        4,
        11,
    }


def test_rejects_forged_proof_for_digest_embedded_in_text(spark):
    forged_leaf = plain_leaf(table(["a row that is not in the dataset"]).to_pylist()[0])
    docs_df = documents(spark, [f"see {forged_leaf}."])
    manifest_df = merkle.build_manifest(docs_df, fields=["text"])
    forged_step = "named_struct('before', '69:see ', 'after', '.')"
    tampered_df = manifest_df.withColumn(
        "proof", F.expr(f"array_prepend(proof, {forged_step})")
    )
    (result,) = merkle.verify(tampered_df, F.lit(forged_leaf)).collect()
    assert result.folded_root == result.root and not result.verified


def test_compute_roots_matches_reference_tree(spark):
    rows = [
        row for row in make_edge_case_documents() if row["lang"] not in ("en", "de")
    ]
    reference_manifest = build_reference_manifest(table(rows).to_pylist())
    expected = {
        (row["lang"], subroot, root) for row, _, subroot, root, _ in reference_manifest
    }
    assert Counter(merkle.compute_roots(documents(spark, rows)).collect()) == Counter(
        expected
    )


def test_diff_reports_changed_added_missing_and_forged_rows(spark):
    def make_docs(*rows):
        return documents(spark, [{"doc_id": key, "text": text} for key, text in rows])

    unchanged = [(0, None), (1, "a"), (None, "b"), (5, "again"), (6, "once")]
    before_df = make_docs(
        *unchanged, (2, ""), (3, "gone"), (None, "c"), (5, "again"), (7, "true")
    )
    after_df = make_docs(
        *unchanged, (2, None), (4, "new"), (None, "d"), (6, "once"), (7, "forged")
    )
    manifest_df = merkle.build_manifest(before_df)
    root = manifest_df.first().root
    assert merkle.diff_against_manifest(manifest_df, before_df, root).collect() == []

    forged_leaf = make_docs((7, "forged")).select(merkle.leaf_digest()).first()[0]
    manifest_df = manifest_df.withColumn(
        "leaf", F.expr(f"if(doc_id = 7, '{forged_leaf}', leaf)")
    )
    actual = {
        row.key: row[1:]
        for row in merkle.diff_against_manifest(manifest_df, after_df, root).collect()
    }
    changed = (1, 0, 0)
    added = (0, 1, 0)
    missing = (0, 0, 1)
    assert actual == {
        None: changed,
        2: changed,
        3: missing,
        5: missing,
    } | dict.fromkeys((4, 6, 7), added)


def test_empty_input_returns_no_rows(spark):
    assert merkle.build_manifest(documents(spark, [])).collect() == []
    assert merkle.compute_roots(documents(spark, [])).collect() == []
