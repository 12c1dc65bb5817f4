"""What Python workers keep between tasks."""

from ledgerflow.llm import common


def test_what_a_worker_kept_is_handed_back_before_the_next_task_starts(monkeypatch):
    steps = []
    monkeypatch.setattr(common, "hand_back", lambda: steps.append("handed back"))
    common.forget()
    steps.clear()
    common.kept(("a",), lambda: steps.append("first"))
    common.kept(("b",), lambda: steps.append("second"))
    common.forget()
    common.forget()  # nothing is left to hand back
    assert steps == ["first", "handed back", "second", "handed back"]
