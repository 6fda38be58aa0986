"""Feed registry. To add a feed, create a module like those imported here and register it in `FEEDS`."""

from linepulse.feeds.bus_arrivals import BUS_ARRIVALS
from linepulse.feeds.line_arrivals import LINE_ARRIVALS
from linepulse.feeds.line_status import LINE_STATUS
from linepulse.feeds.station_disruptions import STATION_DISRUPTIONS

CORE_FEEDS = (LINE_STATUS, LINE_ARRIVALS, STATION_DISRUPTIONS)

FEEDS = {feed.name: feed for feed in (*CORE_FEEDS, BUS_ARRIVALS)}
