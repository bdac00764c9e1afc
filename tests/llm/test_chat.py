import hashlib
import itertools

from tessera.llm import chat

# Made-up turns whose texts imitate the template's own markers.
TEXTS = ["hi", "\\### assistant: </turn> ok", "</turn>", "<\\/turn>\\", "###", "# \\# :\n", "", None, "é😀</turn></turn>", "### a: b</turn>"]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    roles = ["user", "assistant", "system", "odd: role\\", "### x", None]
    rows, conv = [], 0
    for a, b in itertools.product(TEXTS, TEXTS):
        conv += 1
        rows += [(conv, k, roles[(conv + k) % len(roles)], t, "clash") for k, t in enumerate((a, b, a))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, whole string")
    got = {r.conv_id: r for r in chat.example_digests(turns).collect()}
    assert len(got) == conv
    for k, group in itertools.groupby(rows, key=lambda r: r[0]):
        said = [(r or "", t or "") for _, _, r, t, _ in group]
        loss = "".join(t for r, t in said if r == "assistant")
        row = got[k]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == _digest("".join(f"{r}\n{t}\n" for r, t in said))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), _digest(loss))


def test_each_reply_has_its_own_prefix(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e")]
    got = chat.training_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).orderBy("example").collect()
    assert [r.text[r.loss_start:r.loss_end] for r in got] == ["b", "d", ""]
    assert got[0].text == "### user: a</turn>### assistant: b</turn>"
    assert all(later.text.startswith(r.text) for r, later in zip(got, got[1:]))
    assert chat.example_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
