"""pitlane: Spark-native lap-telemetry analytics.

Ingests racing lap records (batch or Structured Streaming), cleans and enriches
them, summarises stints and pit stops, estimates tyre degradation and weather
effects, trains lap-time and degradation models with Spark ML, and projects
every race's finishing order.  Every operator is a DataFrame -> DataFrame
function that handles all races at once, keyed by ``RaceId``.
"""
