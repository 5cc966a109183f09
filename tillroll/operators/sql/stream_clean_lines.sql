-- The streamed table ends holding every line passing the row-level rules, once.
{kept_lines}
