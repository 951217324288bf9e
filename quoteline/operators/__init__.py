"""DataFrame -> DataFrame operators over ticks, bars, the landed table and the topic."""
