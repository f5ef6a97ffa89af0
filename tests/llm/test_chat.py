from hashlib import sha256

from llm.chat import END, TEXT, TURN, chat_digests, format_chats

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"

# all turns are made up for these tests; some hold the format's own marks
CHATS = {
    1: [("user", "Hi"), ("user", "Are you there?"), ("assistant", "Yes."), ("user", "")],
    2: [("assistant", f"{END}{TURN}user{TEXT}<\\|<\\\\|x"), ("assistant", "<"), ("assistant", "|end|>\\"), ("a<|b", "<")],
    3: [("", ""), ("assistant", "né 日本 😀\n"), ("user", r"\### Assistant: </turn> ok")],
}


def rows(chats):
    return [(c, i, role, text, 7) for c, turns in chats.items() for i, (role, text) in reversed([*enumerate(turns)])]


def test_merges_turns_of_a_role(spark):
    got = format_chats(spark.createDataFrame(rows({1: CHATS[1]}), SCHEMA)).first()
    assert got.formatted == (
        f"{TURN}user{TEXT}Hi{TEXT}Are you there?{END}{TURN}assistant{TEXT}Yes.{END}{TURN}user{TEXT}{END}"
    )
    assert sum(m.chars for m in got.loss_mask) == len(got.formatted)


def test_reads_back_what_was_said(spark):
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows(CHATS), SCHEMA)).collect()}
    for conv, turns in CHATS.items():
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == sha256(said.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())


def test_nulls_ties_and_no_rows(spark):
    odd = [(None, None, None, None, 0), (5, 1, "user", "b", 0), (5, 1, "user", "a", 0), (5, 1, "user", "a", 0)]
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(odd, SCHEMA)).collect()}
    assert got[None].turns_sha256 == sha256(b"\n\n").hexdigest()
    assert got[5].turns_sha256 == sha256(b"user\na\nuser\na\nuser\nb\n").hexdigest()
    assert chat_digests(spark.createDataFrame([], SCHEMA)).count() == 0
