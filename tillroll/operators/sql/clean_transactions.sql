-- The clean lines themselves.
{clean_lines}
