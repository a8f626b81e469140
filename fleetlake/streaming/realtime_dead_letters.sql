-- uses: live_verdicts
SELECT msg_partition, msg_offset, reason, msg_value FROM live_verdicts WHERE reason IS NOT NULL
