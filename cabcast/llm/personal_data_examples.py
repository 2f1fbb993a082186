"""A small labelled table of personal data for training the span model.

Every name, number and address is made up for the examples. Brackets mark a
span: ``[kind text]``.
"""

LABELLED = """
Write to [email jane.doe@mail.example.com] before noon.
Contact: [email j_smith+lists@example.org], office 12.
Reach us via [email info(at)example.net] or by post.
Mail [email anna @ example . com] for details.
Schreiben Sie an [email k.maier @ example.de] bis Freitag.
Courriel : [email luc.petit@example.fr]; bureau 4.
Escriba a [email ana(at)correo.example.es] hoy.
[email office(at)example.org]
[email tom.berg(at)mail(dot)example(dot)com]
Send it to [email webmaster (at) example.com].
Questions go to [email p.lane (at) example (dot) org], please.
Kontakt: [email verein(at)stadt.example.de]
Contact: [email sara.lind(at)news.example.com]. We answer soon.
We met (at) noon in the old town.
His handle @runner42 is public.
The meeting @ 10 is short.
Two apples @ 3 each make 6.
The server at [ip 192.168.10.24] is down.
Login from [ip 10.0.0.7] and then [ip 203.0.113.99] failed.
Der Rechner [ip 172.16.254.1] antwortet nicht.
Block [ip 198 . 51 . 100 . 23] at once.
Connexion depuis [ip 203.0.113.5] ce matin.
Version 2.0 replaces version 1.4.12 of the library.
Licensed under the Apache License, Version 2.0.
Licensed under CC BY-NC 4.0.
See section 3.2.1 on page 44.
Pay with [card 4111 1111 1111 1111] today.
Card [card 5500-0000-0000-0004] was declined.
The number [card 4012888888881881] is on file and
Karte [card 4222 2222 2222 2221] ist gesperrt.
la carte [card 5105105105105105] est refusée
the of [card 3782822463100053] and with
y la tarjeta [card 6011000990139424] de
Call [phone +1 (202) 555-0143] now.
Call [phone (202) 555-0175] after six.
Phone: [phone 202-555-0112] or [phone +44 20 7946 0958].
Tel. [phone +49 30 5550 1234], Zimmer 7.
Téléphone [phone +33 1 55 50 12 34] le matin.
Llame al [phone (305) 555-0199] por la tarde.
token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
token = "4e07408562bedb8b60ce05c1decfe3ad16b72230" the of
key 2c26b46b68ffc68ff99b453c1d304134 was revoked
id 7d865e959b2466918c9863afca942d0fb89d7c9a
In 1984 about 12,500 people lived there.
The price rose from 1.99 to 2.49 in 2021.
On 2024-03-15 at 10:45 the train left.
Am 15.03.2024 um 9.30 Uhr begann es.
Le 14/07/1999, 300 000 personnes sont venues.
El 3 de mayo de 2010 hubo 25 casos.
Room 101 has 4 windows and 2 doors.
Order 48213 holds 3 boxes of 120 pieces.
The score was 21-19, 18-21 and 21-15.
Chapter 7 covers 1914-1918 in 30 pages.
Add 250 g of flour, 2 eggs and 100 ml of milk.
About 3.14159 times the width.
A population of 1 402 112 000 was counted.
ISBN 978-3-16-148410-0 is out of print.
"""
