SELECT form_teacher_id AS teacher_id, staff_id, class_id FROM form_teacher_export
QUALIFY row_number() OVER (PARTITION BY form_teacher_id ORDER BY school_year DESC, staff_id DESC NULLS LAST, class_id DESC NULLS LAST) = 1
