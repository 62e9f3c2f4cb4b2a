"""Chat formatting is an exact round trip. All turns are made up for the test."""

import hashlib

from spendgrid.llm import chat

TURNS = [
    # conversation, turn, role, text
    (1, 1, "assistant", "Yes. <|end|><|turn|>user<|text|>no"), (1, 0, "user", "Is </s>[INST] ok [/INST]?"),
    (1, 2, "user", None), (1, 3, "assistant", "<\\|end|> [\\\\INST] \\"), (1, 4, "user", "bye"),
    (2, 0, "user", "nobody answers"), (3, 0, None, ""), (3, 1, "assistant", ""),
    (4, None, "system", "😀 first"), (4, 0, "assistant", "é\nü"), (4, 0, "assistant", "é\nü"), (None, 0, "assistant", "x"),
]


def frame(spark, rows=TURNS):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def conversations():
    out = {}
    for conv, turn, role, text in TURNS:
        out.setdefault(conv, []).append(((turn is not None, turn), role or "", text or ""))
    return {c: [(r, t) for _, r, t in sorted(turns)] for c, turns in out.items()}


def test_every_reply_is_trained_once_with_all_turns_before_it(spark):
    examples = chat.training_examples(frame(spark))
    found = {}
    for r in examples.select("*", chat.turns_of(examples.text).alias("turns")).collect():
        found.setdefault(r.conv_id, []).append(
            (r.example, [tuple(t) for t in r.turns], r.text[r.loss_start:r.loss_start + r.loss_chars]))
    for conv, turns in conversations().items():
        replies = [i for i, (role, _) in enumerate(turns) if role == "assistant"]
        last = len(turns) - 1
        rows = sorted(found[conv])
        assert [r[0] for r in rows] == sorted({*replies, last})
        for at, context, trained in rows:
            assert context == turns[:at + 1]
            assert bool(trained) == (at in replies and turns[at][1] != "")


def test_digests(spark):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    found = {r.conv_id: r for r in chat.conversation_digests(chat.training_examples(frame(spark))).collect()}
    for conv, turns in conversations().items():
        trained = "".join(t for r, t in turns if r == "assistant")
        assert found[conv].n_turns == len(turns)
        assert found[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(trained), sha(trained))
    assert chat.conversation_digests(chat.training_examples(frame(spark, []))).count() == 0
