"""Definitions of the raw flight tables."""

from quayside.plans.spec import (
    BIGINT,
    BINARY,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TableSpec,
    nullable_schema,
)

# The columns of a monthly flight file, in file order.
FLIGHTS = TableSpec(
    "flights",
    nullable_schema(
        year=BIGINT,
        quarter=BIGINT,
        month=BIGINT,
        dayofmonth=BIGINT,
        dayofweek=BIGINT,
        flightdate=DATE,
        reporting_airline=STRING,
        dot_id_reporting_airline=BIGINT,
        iata_code_reporting_airline=STRING,
        tail_number=STRING,
        flight_number_reporting_airline=STRING,
        originairportid=BIGINT,
        originairportseqid=BIGINT,
        origincitymarketid=BIGINT,
        origin=STRING,
        origincityname=STRING,
        originstate=STRING,
        originstatefips=STRING,
        originstatename=STRING,
        originwac=BIGINT,
        destairportid=BIGINT,
        destairportseqid=BIGINT,
        destcitymarketid=BIGINT,
        dest=STRING,
        destcityname=STRING,
        deststate=STRING,
        deststatefips=STRING,
        deststatename=STRING,
        destwac=BIGINT,
        crsdeptime=BIGINT,
        deptime=BIGINT,
        depdelay=BIGINT,
        depdelayminutes=BIGINT,
        depdel15=BIGINT,
        departuredelaygroups=BIGINT,
        deptimeblk=STRING,
        taxiout=BIGINT,
        wheelsoff=STRING,
        wheelson=STRING,
        taxiin=BIGINT,
        crsarrtime=BIGINT,
        arrtime=BIGINT,
        arrdelay=BIGINT,
        arrdelayminutes=BIGINT,
        arrdel15=BIGINT,
        arrivaldelaygroups=BIGINT,
        arrtimeblk=STRING,
        cancelled=BIGINT,
        cancellationcode=STRING,
        diverted=BIGINT,
        crselapsedtime=BIGINT,
        actualelapsedtime=BIGINT,
        airtime=BIGINT,
        flights=BIGINT,
        distance=BIGINT,
        distancegroup=BIGINT,
        carrierdelay=BIGINT,
        weatherdelay=BIGINT,
        nasdelay=BIGINT,
        securitydelay=BIGINT,
        lateaircraftdelay=BIGINT,
        firstdeptime=BIGINT,
        totaladdgtime=BIGINT,
        longestaddgtime=BIGINT,
        divairportlandings=BIGINT,
        divreacheddest=BIGINT,
        divactualelapsedtime=BIGINT,
        divarrdelay=BIGINT,
        divdistance=BIGINT,
        div1airport=STRING,
        div1airportid=BIGINT,
        div1airportseqid=BIGINT,
        div1wheelson=BIGINT,
        div1totalgtime=BIGINT,
        div1longestgtime=BIGINT,
        div1wheelsoff=BIGINT,
        div1tailnum=STRING,
        div2airport=STRING,
        div2airportid=BIGINT,
        div2airportseqid=BIGINT,
        div2wheelson=BIGINT,
        div2totalgtime=BIGINT,
        div2longestgtime=BIGINT,
        div2wheelsoff=BIGINT,
        div2tailnum=STRING,
        div3airport=STRING,
        div3airportid=BIGINT,
        div3airportseqid=BIGINT,
        div3wheelson=BIGINT,
        div3totalgtime=BIGINT,
        div3longestgtime=BIGINT,
        div3wheelsoff=BIGINT,
        div3tailnum=STRING,
        div4airport=STRING,
        div4airportid=BIGINT,
        div4airportseqid=BIGINT,
        div4wheelson=BIGINT,
        div4totalgtime=BIGINT,
        div4longestgtime=BIGINT,
        div4wheelsoff=BIGINT,
        div4tailnum=STRING,
        div5airport=STRING,
        div5airportid=BIGINT,
        div5airportseqid=BIGINT,
        div5wheelson=BIGINT,
        div5totalgtime=BIGINT,
        div5longestgtime=BIGINT,
        div5wheelsoff=BIGINT,
        div5tailnum=STRING,
    ),
    sort_by=("flightdate", "reporting_airline"),
)

FLIGHT_ARCHIVES = TableSpec(
    "flight_archives",
    nullable_schema(
        file_name=STRING, archive_year=INT, archive_month=INT, content=BINARY
    ),
)

AIRPORTS = TableSpec(
    "airports",
    nullable_schema(
        airport_id=BIGINT,
        code=STRING,
        name=STRING,
        city=STRING,
        state=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    sort_by=("airport_id",),
)

CARRIERS = TableSpec("carriers", nullable_schema(code=STRING, enum_value=INT))
