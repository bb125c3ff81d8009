"""Conversations from quotations.  The messages are made up."""

from streamtally.llm.quotes import conversations


def threads(spark, rows):
    found = conversations(spark.createDataFrame(rows, "message_id long, text string"))
    return {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in found.collect()}


def test_nested_and_rewrapped_quotes(spark):
    rows = [
        (1, "Shall we meet\non Monday?"),
        (2, "Yes, at noon.\n\nOn 3 March, A wrote:\n> Shall we  MEET on\n> Monday?"),
        (3, "Fine.\r\n\r\n> Yes, at noon.\r\n>\r\n>> Shall we meet on Monday?"),
        (4, "Me too.\n> > Shall we meet on Monday?"),
        (5, "> something nobody said\nWhat?"),
        (6, None), (7, ""), (8, "plain"), (None, "lost"),
    ]
    found = threads(spark, rows)
    assert found == {
        1: (1, 0, None, "Shall we meet\non Monday?"), 2: (1, 1, 1, "Yes, at noon."), 3: (1, 2, 2, "Fine."), 4: (1, 1, 1, "Me too."),
        5: (5, 0, None, "What?"), 6: (6, 0, None, ""), 7: (7, 0, None, ""), 8: (8, 0, None, "plain"),
    }


def test_the_latest_earlier_copy_is_answered(spark):
    rows = [(i, "hello") for i in (1, 10, 20)] + [(i + 1, f"answer {i}\n> hello") for i in (1, 10, 20)] + [(12, "thanks\n> answer 10\n>> hello"), (12, "thanks\n> answer 10\n>> hello")]
    found = threads(spark, rows)
    assert {k: v[0] for k, v in found.items()} == {1: 1, 2: 1, 10: 10, 11: 10, 12: 10, 20: 20, 21: 20}
    assert conversations(spark.createDataFrame(rows, "message_id long, text string").limit(0)).count() == 0


def test_long_chain(spark):
    rows = [(i, f"turn {i}\n> turn {i - 1}") for i in range(1, 40)]
    assert threads(spark, rows)[39][:3] == (1, 38, 38)
