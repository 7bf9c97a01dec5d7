"""Chat messages: keyword intent routing, fixed replies and forecast bulletins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Keyword rules, tried in this order on the lower-cased message; the first match wins.
GREETINGS = ["hi", "hello", "hey"]              # whole message equals one of these
DEFINITION_PHRASES = ["what is aqi"]            # message contains
THANKS_PHRASES = ["thanks"]                     # message contains
FORECAST_PHRASES = ["forecast", "today", "aqi prediction"]  # message contains

# Fixed replies per intent.
REPLIES = {
    "greeting": "Hi there. You can ask for today's air-quality forecast, or what the index means.",
    "definition": "The air quality index sums up pollution in one number: the higher it is, the greater the risk to health.",
    "thanks": "Glad to help. Come back any time for the next forecast.",
}

SHORT_BULLETIN = "Today's predicted AQI is {aqi} ({category}). PM2.5 prediction: {pm25} µg/m³."
LONG_BULLETIN_LINES = [
    "",
    "Today's AQI Prediction:",
    "",
    "Date: {date}",
    "",
    "Predicted AQI: {aqi}",
    "Category: {category}",
    "",
    "PM2.5 Prediction: {pm25} µg/m³",
    "",
    "AQI Range: {low} - {high}",
    "",
    "If the user asks for explanation or advice, analyze this data and provide insights.",
    "",
]


def _contains_any(text: Column, phrases) -> Column:
    cond = F.lit(False)
    for p in phrases:
        cond = cond | text.contains(p)
    return cond


def intent(message: str = "message") -> Column:
    """Intent of a message by the keyword rules; NULL counts as empty text."""
    text = F.lower(F.coalesce(F.col(message), F.lit("")))
    return (
        F.when(text.isin(GREETINGS), "greeting")
        .when(_contains_any(text, DEFINITION_PHRASES), "definition")
        .when(_contains_any(text, THANKS_PHRASES), "thanks")
        .when(_contains_any(text, FORECAST_PHRASES), "forecast")
        .otherwise("other")
    )


def route_messages(messages: DataFrame) -> DataFrame:
    return messages.select("message_id", "site", intent().alias("intent"))


def number_text(c: str) -> Column:
    """A number as the shortest decimal text that reads back to it (87.3, 90.0)."""
    return F.col(c).cast("string")


def _fill(template: str, values: dict[str, Column]) -> Column:
    """Concatenate ``template`` with its {name} fields replaced by the given columns."""
    parts: list[Column] = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        if head:
            parts.append(F.lit(head))
        parts.append(values[name])
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)


def bulletins(forecast: DataFrame) -> DataFrame:
    """Short and long text of each site's forecast; the long form needs the AQI range."""
    values = {
        "aqi": number_text("predicted_aqi"),
        "category": F.col("category"),
        "pm25": number_text("predicted_pm25"),
        "date": F.date_format("prediction_date", "yyyy-MM-dd"),
        "low": number_text("aqi_low"),
        "high": number_text("aqi_high"),
    }
    long_text = _fill("\n".join(LONG_BULLETIN_LINES), values)
    return forecast.select(
        "site",
        _fill(SHORT_BULLETIN, values).alias("short_text"),
        F.when(F.col("aqi_low").isNotNull(), long_text).alias("long_text"),
    )


def chat_replies(messages: DataFrame, bulletin: DataFrame) -> DataFrame:
    """Reply to each message: fixed text, the site's short bulletin, or NULL for other intents."""
    routed = route_messages(messages)
    fixed = F.when(F.col("intent") == "greeting", REPLIES["greeting"])
    for name in ("definition", "thanks"):
        fixed = fixed.when(F.col("intent") == name, REPLIES[name])
    joined = routed.join(bulletin.select("site", "short_text"), "site", "left")
    reply = F.when(F.col("intent") == "forecast", F.col("short_text")).otherwise(fixed)
    return joined.select("message_id", "site", "intent", reply.alias("reply"))
