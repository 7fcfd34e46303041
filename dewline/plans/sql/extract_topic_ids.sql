-- uses: classify_messages
SELECT message_id,
    regexp_replace(string_split(topic, '/')[2], '[^[:xdigit:]:]', '', 'g') AS gateway_id,
    regexp_replace(string_split(topic, '/')[3], '[^[:xdigit:]:]', '', 'g') AS device_id
FROM gateway_messages JOIN classify_messages USING (message_id)
WHERE outcome = 'accepted'
