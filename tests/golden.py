"""Twelve hand-written flights covering noon, ties, duplicates, nulls, bad text and a leap day.

Made up for the tests. The header spells AirlineID like the raw export and carries a
surplus Note column.
"""

import csv
import io

GOLDEN_CSV = """Year,FlightDate,Carrier,Flights,Origin,Dest,AirlineID,DepTime,DepDelayMinutes,ArrTime,ArrDelayMinutes,DayOfWeek,FlightNum,UniqueCarrier,ArrDelay,Note
2024,2024-02-28,AA,1.00,BOS,ORD,1,0800,0.00,1000,0.00,3,10,AA,-5.00,"best first leg, leap-day gap"
2024,2024-02-28,AA,1.00,BOS,ORD,1,0800,0.00,1000,0.00,3,10,AA,-5.00,exact duplicate
2024,2024-02-28,UA,1.00,BOS,ORD,2,1200,0.00,1400,0.00,3,20,UA,-5.00,noon first leg and tie
2024,2024-02-28,DL,1.00,BOS,ORD,3,1201,1.00,1400,0.00,3,30,DL,-30.00,too late for a first leg
2024,2024-02-28,DL,1.00,BOS,ORD,3,0900,0.00,,,3,31,DL,,diverted
2024,2024-02-28,DL,1.00,BOS,ORD,3,,,,,3,32,DL,,cancelled
2024,2024-03-01,UA,1.00,ORD,SFO,2,1200,0.00,1500,3.00,5,21,UA,3.00,noon second leg
2024,2024-03-01,AA,1.00,ORD,SFO,1,1500,9.00,1800,10.00,5,11,AA,10.00,worse second leg
2024,2024-03-01,DL,1.00,ORD,SFO,3,1159,0.00,1430,0.00,5,33,DL,-20.00,too early for a second leg
2024,2024-02-29,AA,1.00,ORD,SFO,1,1500,0.00,1730,0.00,4,12,AA,-25.00,gap of one day
2024,2024-03-01,AA,1.00,ORD,BOS,1,2400,0,0300,0,5,13,AA,0.00,return to start; zero spelled 0
2024,not-a-date,UA,1.00,,SFO,2,n/a,0.00,1000,0.00,5,22,UA,-1.00,null origin; bad date and time
"""


def golden_raw(spark):
    """The golden rows as a raw frame: every column a nullable string, empty fields null."""
    reader = csv.reader(io.StringIO(GOLDEN_CSV))
    header = next(reader)
    data = [tuple(v if v != "" else None for v in r) for r in reader]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in header))
