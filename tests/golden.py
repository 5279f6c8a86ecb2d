"""A ten-line access log, made up for the tests, with answers worked out by hand.

Lines 1-4 form the first 5-minute session (line 4 only because fractions of
a second are dropped and the window is closed); lines 6 and 7 are not
GET/PUT over HTTP/1.1, so their whole quoted request is the URL; lines 9
and 10 follow a long idle gap and carry a comma in the URL.
"""

FILLER = "10.0.0.1:80 0.1 0.2 0.1 200 200 0 512"
AGENT = '"agent 1.0" - -'


def line(ts: str, client: str, request: str) -> str:
    return f"{ts} lb {client} {FILLER} {request} {AGENT}"


LINES = [
    line("2015-07-22T09:00:00.900000Z", "192.0.2.1:5001", '"GET http://example.com/a HTTP/1.1"'),
    line("2015-07-22T09:00:10.100000Z", "192.0.2.1:5002", '"GET http://example.com/a HTTP/1.1"'),
    line("2015-07-22T09:02:00.000000Z", "192.0.2.2:5003", '"GET http://example.com/a HTTP/1.1"'),
    line("2015-07-22T09:05:00.999999Z", "192.0.2.1:5004", '"put http://example.com/b http/1.1"'),
    line("2015-07-22T09:05:01.000000Z", "192.0.2.1:5005", '"GET http://example.com/a HTTP/1.1"'),
    line("2015-07-22T09:05:01.500000Z", "192.0.2.2:5006", '"POST http://example.com/a HTTP/1.1"'),
    line("2015-07-22T09:10:01.000000Z", "192.0.2.2:5007", '"GET http://example.com/a HTTP/1.0"'),
    line("2015-07-22T09:10:02.000000Z", "192.0.2.2:5008", '"GET http://example.com/a HTTP/1.1"'),
    line("2015-07-22T11:00:00.000000Z", "198.51.100.7:5009", '"GET http://example.com/c?x=1,2 HTTP/1.1"'),
    line("2015-07-22T11:00:07.000000Z", "198.51.100.7:5010", '"GET http://example.com/c?x=1,2 HTTP/1.1"'),
]

A, B, C = "192.0.2.1", "192.0.2.2", "198.51.100.7"
U = "http://example.com"
REQ6 = '"POST http://example.com/a HTTP/1.1"'
REQ7 = '"GET http://example.com/a HTTP/1.0"'

HITS_PER_SESSION_IP = {("Session_1", A, 3), ("Session_1", B, 1), ("Session_2", A, 1), ("Session_2", B, 2),
                       ("Session_3", B, 1), ("Session_4", C, 2)}
UNIQUE_URLS_PER_SESSION = {("Session_1", 2), ("Session_2", 3), ("Session_3", 1), ("Session_4", 1)}
UNIQUE_URLS_PER_SESSION_IP = {("Session_1", A, 2), ("Session_1", B, 1), ("Session_2", A, 1), ("Session_2", B, 2),
                              ("Session_3", B, 1), ("Session_4", C, 1)}
TIME_SPENT = {(A, f"{U}/a", 301), (A, f"{U}/b", 0), (B, f"{U}/a", 482), (B, REQ6, 0), (B, REQ7, 0),
              (C, f"{U}/c?x=1,2", 7)}
AVG_TIME = {(A, 150), (B, 160), (C, 7)}
HITS_PER_IP_URL = {(A, f"{U}/a", 3), (A, f"{U}/b", 1), (B, f"{U}/a", 2), (B, REQ6, 1), (B, REQ7, 1),
                   (C, f"{U}/c?x=1,2", 2)}
TOP_URL = {(A, f"{U}/a", 3), (B, f"{U}/a", 2), (C, f"{U}/c?x=1,2", 2)}
MOST_ENGAGED = [B, A, C]
REPORT_LINES = [
    "(Session_1,192.0.2.1,3)", "(Session_1,192.0.2.2,1)", "(Session_2,192.0.2.1,1)",
    "(Session_2,192.0.2.2,2)", "(Session_3,192.0.2.2,1)", "(Session_4,198.51.100.7,2)",
]
