import hashlib
import os

from barsmith.llm import chats

SCHEMA = "conv_id long, turn long, role string, text string, depth long, node string"


def talk():
    """Conversations made up for the test; some texts imitate control marks."""
    opening = [("system", "be brief"), ("user", "<|end|> hi <\\| <|role|>")]
    rows = [(c, i, r, t) for c in range(6) for i, (r, t) in enumerate([*opening, ("assistant", f"answer {c % 3} é <"), ("user", "|>ok"), ("assistant", "<|text|>" * c)])]
    rows += [(7, 0, "system", "be brief"), (8, 0, None, None), (8, None, "assistant", ""), (9, 1, "assistant", "twice"), (9, 1, "assistant", "twice"), (-1, 0, "user", "</s>[INST] ok [/INST]")]
    rows += [(10, i, "user", "again") for i in range(3000)] + [(None, 0, "user", "x")]
    return rows


def test_conversations_come_back_whole(spark):
    rows = talk()
    want = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    got = {r.conv_id: r for r in chats.round_trip(spark.createDataFrame([(*r, 1, "n") for r in rows], SCHEMA)).collect()}
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_masks_show_each_turn_its_own_past_only(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tree, paths = chats.token_tree(spark.createDataFrame([(*r, 1, "n") for r in talk() if r[0] != 10], SCHEMA), f.read())
    nodes = {bytes(r.node): r for r in tree.collect()}
    layout = [i for r in sorted(nodes.values(), key=lambda r: r.start) for i in r.ids]
    assert all(layout[r.start:r.start + len(r.ids)] == r.ids for r in nodes.values())
    walks = {}
    for r in sorted(paths.collect(), key=lambda r: r.depth):
        walks.setdefault(r.conv_id, []).append(nodes[bytes(r.node)])
    for walk in walks.values():
        past = []
        for turn in walk:
            seen = [i for a in turn.attends for i in layout[a["first"]:a["last"]]]
            assert seen == past and turn.position == len(past)
            past += turn.ids
    # depth-first: what hangs under a turn follows it without a gap
    for depth in range(4):
        order = [next((bytes(w[depth].node) for w in walks.values() if len(w) > depth and any(t.node == r.node for t in w)), None) for r in sorted(nodes.values(), key=lambda r: r.start) if r.depth >= depth]
        runs = [x for i, x in enumerate(order) if i == 0 or order[i - 1] != x]
        assert len(runs) == len(set(runs))


def test_empty_table(spark):
    assert chats.round_trip(spark.createDataFrame([], SCHEMA)).count() == 0
