SELECT msg_offset, reason, field_name FROM flight_message_faults
