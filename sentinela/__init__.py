"""sentinela: incident monitoring from public social-media posts, on Spark.

Raw post lines are parsed, filtered by language and folded onto their original
posts as versions of a keyed event table; pending events are categorised with a
keyword dictionary and located against a gazetteer of stored geocoder answers;
reports rank states, cities and senders, follow daily trends and list map points.
"""
