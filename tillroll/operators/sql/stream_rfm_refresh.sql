-- The refreshed scores end equal to the batch scores over all lines.
{rfm_table}
