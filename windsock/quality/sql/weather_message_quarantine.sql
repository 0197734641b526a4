SELECT msg_offset, sent_at, reason, payload_bytes FROM weather_message_faults
