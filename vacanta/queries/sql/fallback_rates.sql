-- Units per US dollar on days without a usable document.
SELECT currency, per_usd::DOUBLE AS per_usd
FROM (VALUES ('KZT', 450), ('RUB', 90), ('USD', 1), ('EUR', 0.92), ('UAH', 38)) t(currency, per_usd)
