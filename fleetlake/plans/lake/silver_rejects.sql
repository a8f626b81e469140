-- uses: lake_verdicts
SELECT msg_partition, msg_offset, reason, msg_value FROM lake_verdicts WHERE reason IS NOT NULL
