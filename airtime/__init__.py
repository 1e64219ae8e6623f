"""airtime: a Spark engine for television programme guide data.

Feeds are selected, validated, cleaned and merged into airing, programme and
export tables; the guide is then published as JSON for streaming partners, XML
for set-top boxes and bilingual tables for websites.
"""
