"""The bus arrivals feed.

Buses use the same payload format as trains, so this feed reuses the line arrivals definition. Its
name gives it a separate landing folder, raw table, ledger, staging view and check report.
"""

from dataclasses import replace

from linepulse.feeds.line_arrivals import LINE_ARRIVALS

BUS_ARRIVALS = replace(LINE_ARRIVALS, name="bus_arrivals")
