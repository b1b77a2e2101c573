"""Manually written and annotated texts, separate from the tagger's training data.

All people, secrets and numbers are fictitious.
"""

import re

# Development set: errors on these texts prompted new types of training examples.
DEV_SET = r"""
Hi ⟦person|Priya⟧,
thanks for the quick turnaround. I spoke to ⟦person|Daniel Whitcombe⟧ this morning and
⟦person|Whitcombe⟧ is fine with moving the review to Thursday.
Kind regards,
⟦person|Oyelaran Adebisi⟧
Senior Buyer, Northwind Traders
---
DISCHARGE SUMMARY
Patient: ⟦person|MARGARET O'DONNELL⟧
MRN: ⟦account|00482913⟧
Attending physician: Dr. ⟦person|Venkataraman⟧
Mrs. ⟦person|O'Donnell⟧ was admitted on March 3 with chest pain and left in Good Condition.
---
# production settings
DATABASE_HOST=db-03.internal
DATABASE_PASSWORD=⟦secret|tq8!Lm-zz.Panther⟧
STRIPE_SECRET_KEY=⟦secret|sk_test_madeUpForThisTest0000abcd⟧
LOG_LEVEL=debug
---
curl -H "Authorization: Bearer ⟦secret|eyJtYWRl.dXAtZm9yLXRlc3Rz.q7-Zk_0fLw3⟧" https://example.com
---
{"user": {"name": "⟦person|Ingrid Solheim⟧", "role": "Editor",
  "apiKey": "⟦secret|4c1e-77ab-90fd-aa12⟧"}}
---
The council met on Tuesday. "We cannot go on like this," ⟦person|Tendai Murombo⟧ said after the
vote. Opposition leader ⟦person|Helen Ashworth⟧ disagreed, and accused ⟦person|Murombo⟧ of stalling.
The Riverside Development Plan returns to the Planning Committee in June.
---
Sehr geehrte Frau ⟦person|Brandstätter⟧,
bitte überweisen Sie den Betrag auf IBAN ⟦account|DE00 1234 5678 9012 3456 78⟧ bis Ende Mai.
Mit freundlichen Grüßen
⟦person|Jürgen Wollenhaupt⟧
---
Bonjour, je m'appelle ⟦person|Maëlle Kervadec⟧. Mon mot de passe : ⟦secret|crêpe-au-sucre-29⟧ ne
fonctionne plus depuis la mise à jour de Windows.
---
Estimado Sr. ⟦person|Ibarretxe⟧: su DNI ⟦account|00000023T⟧ ha sido verificado por
⟦person|Carmen Villalobos⟧ en la oficina de San Sebastián.
---
ok so the wifi password is ⟦secret|maple_syrup_2031⟧ and if that fails ask ⟦person|Kevin⟧ downstairs
---
Dear Customer,
your order has shipped. Customer Service is open Monday to Friday.
Thank you for choosing Blue Harbor.
Sincerely,
The Blue Harbor Team
---
To reset your password, open Account Settings and choose Forgot Password. The token is valid for 24
hours. A strong password is long and hard to guess.
---
def login(user, password=None, token=None):
    password = os.environ["APP_PASSWORD"]
    return sorted(users, key=len)
---
commit 3f9c2ab81d7e4c05a6b1f0e9d8c7b6a594837261
Author: ⟦person|Wojciech Pietrzak⟧
Date: Mon Feb 3 10:12:44 2025
Fix off-by-one in the ring buffer. Reviewed by ⟦person|Amara Nwosu⟧.
---
The John Hancock Center stands on Michigan Avenue, not far from the Art Institute and
Lake Shore Drive.
---
Applicant: ⟦person|Nguyen Thi Lan⟧
SSN: ⟦account|000-12-3456⟧
Passport number ⟦account|X0012345⟧, issued in 2019. Please quote ⟦account|000-12-3456⟧ on all forms.
---
Server=tcp:sql.example.com,1433;Database=shop;Uid=app;Pwd=⟦secret|N0t+a/Real.One⟧;Encrypt=yes
---
From: ⟦person|Bartholomew Quince⟧
To: ⟦person|Sarah Lindqvist⟧
Subject: Quarterly Budget Review
⟦person|Sarah⟧, the numbers are attached. ⟦person|QUINCE⟧ is how the bank spells me.
---
Prof. ⟦person|Ludwig van der Meulen⟧ and ⟦person|Emily R. Castellanos⟧ shared the Turing Lecture
this year; ⟦person|Castellanos⟧ spoke first.
---
The interview with ⟦person|Zsófia Halmágyi⟧ took place in a café near the Danube.
---
db:
  user: admin
  password: '⟦secret|blue giraffe at noon⟧'
  port: 5432
---
I pasted ⟦secret|ghp_MadeUpMadeUpMadeUpMadeUp12345678abcd⟧ into the chat by mistake,
please revoke it.
---
Release 4.2.1 adds state-of-the-art full-text search (see docs/search/index.html),
part no. 88-1204-B, and is licensed under the Apache License, Version 2.0.
---
WITNESS: ⟦person|ROBERT MCALLISTER⟧
MR. ⟦person|MCALLISTER⟧: I WAS AT HOME ALL EVENING.
THE COURT: THANK YOU.
---
Your temporary passcode: ⟦secret|739204⟧. Do not share it.
Your account number is ⟦account|55501234987⟧.
---
postgres://reporting:⟦secret|s3cr3t-Fox⟧@db.example.com:5432/warehouse
"""
# Held-out set: written last and never used to train or tune the tagger.
HELD_OUT = r"""
Hello ⟦person|Gwendolyn⟧,
I have reset the staging box. The root password is ⟦secret|Tundra#4471⟧ for now; change it when you
log in. If ⟦secret|Tundra#4471⟧ is rejected, ping ⟦person|Carlos Etxeberria⟧ in
Platform Engineering.
Cheers, ⟦person|Anselm⟧
---
Tenant: ⟦person|Rosalind Achterberg-Hume⟧
Landlord: Mr ⟦person|P. Dlamini⟧
The Tenant shall pay Rent to account no. ⟦account|20-00-00 55779911⟧ on the first Business Day.
⟦person|DLAMINI⟧ may inspect the Premises on notice.
---
export SLACK_BOT_TOKEN="⟦secret|xoxb-000000000000-made-up-ForThisTestOnly⟧"
export AWS_REGION="eu-west-1"
export AWS_SECRET_ACCESS_KEY=⟦secret|madeUp/K9ZZENG+bQxRfiCYNOTAREALKEY0⟧
---
Photographer ⟦person|Laura Benedetti⟧ spent two winters in the High Atlas. ⟦person|Benedetti⟧'s
book, Stone and Snow, appears in October. "It was cold," she told ⟦person|Ikechukwu Obiora⟧
of the Herald.
---
2025-03-02 11:40:07 WARN auth-service login failed user=mfernand reason=bad_password attempt=3
2025-03-02 11:40:19 DEBUG auth-service GET /cb?code=2&access_token=⟦secret|ya00.a0Af-made_up⟧
---
Herr ⟦person|Özdemir⟧ hat am Montag angerufen. Sein Kennwort lautet ⟦secret|Sommer2031⟧. Bitte
⟦person|Özdemir⟧ bis Freitag zurückrufen, die Rechnung liegt in der Buchhaltung.
---
Madame ⟦person|Lefèvre-Dubreuil⟧ a signé le bail à Saint-Étienne avec ⟦person|Nicolas Arquembourg⟧.
---
Chapter Three: The Long Way Home. In Which Our Heroes Cross the Grey River and Lose the Key.
The key was under the mat, as it always is, and the secret is that nobody ever looked.
---
<add key="SmtpHost" value="mail.example.com" />
smtp.password = ⟦secret|g00se.down.pillow⟧
smtp.port = 587
---
Employee: ⟦person|HASSAN AL-MANSOURI⟧   Dept: FINANCE   Tax ID: ⟦account|00-1234567⟧
Approved by ⟦person|Philippa Oyelowo⟧ on 12 May 2024.
---
We compare Stochastic Gradient Descent with Adam on CIFAR-10 and ImageNet-1k (Table 2). Each token
is mapped to a key, a query and a value, as in the original Transformer.
---
my name is ⟦person|omar haddadi⟧, i lost my card and my pin is ⟦secret|4096⟧ can u help
---
Paciente: ⟦person|Lucía Quintanilla Robles⟧. La Dra. ⟦person|Iturralde⟧ la verá el lunes en el
Hospital General.
---
mysql -u backup --password=⟦secret|f1sh&chips⟧ --host=db.internal --single-transaction shop
---
Present: ⟦person|Peter Vantongeren⟧ (chair), ⟦person|Aisha Rahimi⟧, ⟦person|Thaddeus Okonkwo⟧.
⟦person|Vantongeren⟧ opened the Annual General Meeting at 7 pm. ⟦person|Rahimi⟧ read the minutes.
---
const client = new Client({ baseUrl: "https://example.com",
  authToken: '⟦secret|b7f2.91ce.made-up⟧' });
"""
_SPAN = re.compile(r"⟦(\w+)\|(.*?)⟧")


def parse_annotated_texts(corpus):
    """Return the plain texts and a list of ``(kind, start, end)`` spans for each."""
    texts, spans = [], []
    for annotated in corpus.strip().split("\n---\n"):
        starts = [
            (len(_SPAN.sub(r"\2", annotated[: m.start()])), m)
            for m in _SPAN.finditer(annotated)
        ]
        spans.append([(m[1], start, start + len(m[2])) for start, m in starts])
        texts.append(_SPAN.sub(r"\2", annotated))
    return texts, spans
