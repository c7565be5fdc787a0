-- The currencies of the standard report, with their place and peg.
SELECT ord, currency, peg::DOUBLE AS peg
FROM (VALUES (1, 'INR', NULL), (2, 'USD', 1.0), (3, 'EUR', NULL), (4, 'GBP', NULL),
             (5, 'BRL', NULL), (6, 'MXN', NULL), (7, 'AED', 3.6725)) tracked(ord, currency, peg)
