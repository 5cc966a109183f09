-- The streamed funnel ends equal to the batch funnel over all events.
{funnel_from_events}
