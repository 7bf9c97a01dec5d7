from aerocast.operators.chat import REPLIES, chat_replies


def test_reply_per_intent_and_site(spark):
    # The chat turns and the bulletin are made up for the test.
    messages = spark.createDataFrame([
        (1, "A", "Hello"), (2, "A", "What is AQI, please?"), (3, "B", "many thanks"), (4, "A", "Forecast?"),
        (5, "B", "how is the air today"), (6, "A", "hello there"), (7, None, None), (8, "A", "thanks for the forecast"),
    ], "message_id long, site string, message string")
    bulletin = spark.createDataFrame([("A", "Bulletin of A")], "site string, short_text string")
    got = {r.message_id: (r.intent, r.reply) for r in chat_replies(messages, bulletin).collect()}
    assert got == {
        1: ("greeting", REPLIES["greeting"]),
        2: ("definition", REPLIES["definition"]),
        3: ("thanks", REPLIES["thanks"]),
        4: ("forecast", "Bulletin of A"),
        5: ("forecast", None),  # no forecast for this site
        6: ("other", None),
        7: ("other", None),
        8: ("thanks", REPLIES["thanks"]),  # the earlier rule wins
    }
