"""Templates that look far back in a conversation."""

from __future__ import annotations

from visitlens.llm import chat_format


def test_long_conversations_are_rendered_from_their_first_turn(spark):
    def numbered(turns):
        """Writes a header from the first turn, numbers the turns and demands that user and assistant alternate."""
        if not turns:
            return ""
        if [t["role"] for t in turns] != ["system", *["user", "assistant"] * len(turns)][: len(turns)]:
            raise ValueError("roles must alternate after the system turn")
        return f"# {turns[0]['text']}\n" + "".join(f"{i} {t['text']}\n" for i, t in enumerate(turns[1:], 1))

    def closing(turns):
        """Changes the start of the output once there are twenty turns."""
        return ("long:" if len(turns) >= 20 else "") + "".join(f"<{t['text']}>" for t in turns)

    roles = ["system", *["user", "assistant"] * 20]
    turns = [{"role": r, "text": f"made up {i}"} for i, r in enumerate(roles)]
    rows = [(c, i, t["role"], t["text"]) for c in (1, 2) for i, t in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for template in (numbered, closing):
        out = chat_format.format_turns(table, template).collect()
        for c in (1, 2):
            text = ""
            for r in sorted((r for r in out if r["conv_id"] == c), key=lambda r: r["position"]):
                text = text[: len(text) - r["dropped"]] + r["formatted"]
                if r["loss_start"] is not None:
                    assert r["formatted"][r["loss_start"] :][: r["loss_length"]] == turns[r["position"]]["text"] or r["dropped"]
            assert text == template(turns)
