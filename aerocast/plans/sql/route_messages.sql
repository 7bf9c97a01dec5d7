-- Intent of each chat message by the keyword rules.
-- DuckDB SQL over the landed tables registered as views under their names.
SELECT message_id, site,
  CASE WHEN lower(coalesce(message, '')) IN ('hi', 'hello', 'hey') THEN 'greeting'
       WHEN contains(lower(coalesce(message, '')), 'what is aqi') THEN 'definition'
       WHEN contains(lower(coalesce(message, '')), 'thanks') THEN 'thanks'
       WHEN contains(lower(coalesce(message, '')), 'forecast') OR contains(lower(coalesce(message, '')), 'today')
            OR contains(lower(coalesce(message, '')), 'aqi prediction') THEN 'forecast'
       ELSE 'other' END AS intent
FROM chat_messages
